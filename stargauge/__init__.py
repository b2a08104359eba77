"""Predict star ratings from review text on Spark."""

from stargauge.operators.classifier import TextClassifier
from stargauge.operators.cleaning import TextCleaner
from stargauge.operators.features import FeatureSpace
from stargauge.operators.splits import stage_examples
from stargauge.operators.training import TrainingSet
from stargauge.sources.jsonl import read_json, read_lines
from stargauge.sources.models import load_model, save_model
from stargauge.sources.storage import Scratch
from stargauge.sources.versioned import VersionedFolder

__all__ = [
    "FeatureSpace",
    "Scratch",
    "TextClassifier",
    "TextCleaner",
    "TrainingSet",
    "VersionedFolder",
    "load_model",
    "read_json",
    "read_lines",
    "save_model",
    "stage_examples",
]
