"""Save and load toxicity models, so later corpora and streams are scored consistently without retraining."""

import json
from dataclasses import asdict

import numpy as np
from pyspark.sql import SparkSession

from tallyfleet.llm.label_model import LabelModel
from tallyfleet.llm.toxicity import FeatureExtractor, ToxicityModel
from tallyfleet.llm.voters import Pattern, Vocabulary
from tallyfleet.sources.folders import read_text, is_file, write_text_if_absent

_MODEL_FORMAT = "tallyfleet toxicity model 1"


def save_model(spark: SparkSession, model: ToxicityModel, path: str) -> None:
    """Atomically write a model to a new JSON file. The file stores word hashes and no corpus text.

    Its size depends on `SupervisionConfig.max_words` rather than corpus size: at most about 3 MB by default.
    """
    if is_file(spark, path):
        raise FileExistsError(f"{path} exists already")
    label_model = model.label_model
    payload = {
        "format": _MODEL_FORMAT,
        "words": model.features.vocabulary.words.tolist(),
        "patterns": [asdict(pattern) for pattern in model.features.patterns],
        "weights": model.weights.tolist(),
        "bias": model.bias,
        "voters": list(model.voters),
        "sides": label_model.sides,
        "moments": label_model.moments.tolist(),
        "min_correlation": label_model.min_correlation,
    }
    write_text_if_absent(spark, path, json.dumps(payload))


def load_model(spark: SparkSession, path: str) -> ToxicityModel:
    """Load a model written by `save_model`. Its scores are bit-for-bit identical to the original's."""
    payload = json.loads(read_text(spark, path))
    if not isinstance(payload, dict) or payload.get("format") != _MODEL_FORMAT:
        raise ValueError(f"{path} does not hold a toxicity model")
    patterns = [Pattern(**pattern) for pattern in payload["patterns"]]
    extractor = FeatureExtractor(
        Vocabulary(np.array(payload["words"], np.int64)), patterns
    )
    label_model = LabelModel(
        np.array(payload["moments"]), payload["sides"], payload["min_correlation"]
    )
    return ToxicityModel(
        extractor,
        np.array(payload["weights"]),
        payload["bias"],
        payload["voters"],
        label_model,
    )
