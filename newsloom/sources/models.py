"""Save and load the scoring model."""

from dataclasses import asdict

from newsloom.operators.model import ScoringProfile, ScoringModel
from newsloom.sources.store import Commit, TableStore


def save_model(commit: Commit, model: ScoringModel, name: str = "model") -> None:
    """Store the model's catalog terms, corpus size and scoring profile as part of a commit."""
    commit.replace(name, model.terms)
    commit.note(name, {"n_docs": model.n_docs, "profile": asdict(model.profile)})


def load_model(store: TableStore, name: str = "model") -> ScoringModel:
    terms = store.read(name)
    metadata = store.note(name)
    return ScoringModel(
        terms, metadata["n_docs"], ScoringProfile(**metadata["profile"])
    )
