"""Weakly supervised toxicity detection with noisy voters, a label model and a linear classifier."""

from epilake.llm.toxicity.classifier import (
    ToxicityModel,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)

__all__ = ["ToxicityModel", "drop_toxic", "score_toxicity", "train_toxicity"]
