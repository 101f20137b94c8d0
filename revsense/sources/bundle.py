"""Saving and loading a fitted bundle.

A bundle is everything needed to score new text without refitting: the
feature pipeline (preparation settings, stop words, stemmer, vocabularies,
IDF weights, assembler), the stems of frequent tokens, the label dictionary
and the three classifiers.

Layout: ``<path>/<version>/`` holds ``features/``, ``stems/``, one folder per model,
``bundle.json`` and a ``_COMPLETE`` marker written last.  A save never
touches an existing version; loading picks the newest complete version, so
a bundle at a path is replaced only once its successor is complete, and a
failed save leaves the previous bundle in place.  All I/O goes through
Spark and Hadoop, so any path scheme works.
"""

from __future__ import annotations

import json
import time
import uuid
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LinearSVCModel, LogisticRegressionModel, NaiveBayesModel, OneVsRestModel
from pyspark.sql import DataFrame, SparkSession

from revsense.config import MODEL_NAMES
from revsense.session import list_dirs, list_files, path_exists, publish_text, read_text, write_text

_MODEL_TYPES = {t.__name__: t for t in (NaiveBayesModel, LogisticRegressionModel, LinearSVCModel, OneVsRestModel)}
_MARKER = "_COMPLETE"


class BundleError(RuntimeError):
    """A bundle is missing, incomplete or lacks a part."""


@dataclass
class Bundle:
    features: PipelineModel
    labels: list
    models: dict
    info: dict = field(default_factory=dict)
    #: (token, stem) of frequent tokens: what words a term stands for.
    stem_table: DataFrame | None = None

    @property
    def fields(self) -> list:
        return list(self.info.get("text_fields", ["title", "review"]))

    @property
    def stems(self) -> bool:
        """Whether words are stemmed, as training was told."""
        return self.info.get("config", {}).get("stem", True)


def _stamp() -> str:
    """A name that sorts by time and is never given twice."""
    return f"v{int(time.time() * 1000):014d}-{uuid.uuid4().hex[:8]}"


def save_bundle(spark: SparkSession, bundle: Bundle, path: str) -> str:
    """Write a new version of the bundle under ``path``; returns the version folder."""
    missing = [m for m in MODEL_NAMES if m not in bundle.models]
    if missing:
        raise BundleError(f"bundle lacks models: {missing}")
    version = _stamp()
    base = f"{path.rstrip('/')}/{version}"
    bundle.features.write().save(f"{base}/features")
    if bundle.stem_table is not None:
        bundle.stem_table.write.parquet(f"{base}/stems")
    for name in MODEL_NAMES:
        bundle.models[name].write().save(f"{base}/{name}")
    meta = dict(bundle.info)
    meta["labels"] = list(bundle.labels)
    meta["has_stem_table"] = bundle.stem_table is not None
    meta["model_types"] = {name: type(bundle.models[name]).__name__ for name in MODEL_NAMES}
    write_text(spark, f"{base}/bundle.json", json.dumps(meta, sort_keys=True))
    write_text(spark, f"{base}/{_MARKER}", version)
    return base


def latest_version(spark: SparkSession, path: str) -> str | None:
    for name in reversed(list_dirs(spark, path)):
        if path_exists(spark, f"{path.rstrip('/')}/{name}/{_MARKER}"):
            return f"{path.rstrip('/')}/{name}"
    return None


def load_bundle(spark: SparkSession, path: str) -> Bundle:
    """Load the newest complete version; fail early when a part is missing."""
    base = latest_version(spark, path)
    if base is None:
        raise BundleError(f"no complete bundle under {path}")
    return load_version(spark, base)


def load_version(spark: SparkSession, base: str) -> Bundle:
    """Load one version of a bundle from its folder."""
    if not path_exists(spark, f"{base}/{_MARKER}"):
        raise BundleError(f"no complete bundle at {base}")
    parts = ["features", "bundle.json", *MODEL_NAMES]
    missing = [p for p in parts if not path_exists(spark, f"{base}/{p}")]
    if missing:
        raise BundleError(f"bundle {base} lacks {missing}")
    meta = json.loads(read_text(spark, f"{base}/bundle.json"))
    labels = meta.pop("labels", None)
    if not labels:
        raise BundleError(f"bundle {base} has no label dictionary")
    types = meta.pop("model_types")
    stems = None
    if meta.pop("has_stem_table", False):
        if not path_exists(spark, f"{base}/stems/_SUCCESS"):
            raise BundleError(f"bundle {base} lacks its stems")
        stems = spark.read.schema("token string, stem string").parquet(f"{base}/stems")
    features = PipelineModel.load(f"{base}/features")
    models = {name: _MODEL_TYPES[types[name]].load(f"{base}/{name}") for name in MODEL_NAMES}
    return Bundle(features, labels, models, meta, stems)


def put_in_service(spark: SparkSession, path: str, service_path: str) -> str:
    """Make the newest complete bundle at ``path`` the one that scoring programs load; returns its folder.

    ``service_path`` holds one small pointer file for each change, and the newest
    counts.  A pointer appears in one step and names a complete bundle, so there is
    always a bundle in service; to go back, put the earlier bundle in service again.
    """
    version = latest_version(spark, path)
    if version is None:
        raise BundleError(f"no complete bundle under {path}")
    publish_text(spark, service_path, _stamp(), version)
    return version


def load_bundle_in_service(spark: SparkSession, service_path: str) -> Bundle:
    """The bundle that was last put in service; nothing is fitted."""
    pointers = list_files(spark, service_path)
    if not pointers:
        raise BundleError(f"no bundle in service at {service_path}")
    return load_version(spark, read_text(spark, f"{service_path.rstrip('/')}/{pointers[-1]}").strip())
