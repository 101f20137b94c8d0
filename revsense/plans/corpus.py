"""The labelled review corpus prepared once and shared by the jobs.

``ReviewCorpus`` reads the tables, keeps one row per review id, prepares
every text field with one shared preparation, and fits vocabulary, IDF
weights and label dictionary on the accepted train rows (all of them, as the
original job does, or only the training side when asked).  Expensive
intermediate frames are written once to the shared work folder and reused by
every later step and job of the application; nothing stays cached on the executors.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revsense.config import TEST_FILE, TrainConfig
from revsense.functions.labels import encode_label
from revsense.operators import features as feat
from revsense.operators.labels import dictionary_labels, label_dictionary
from revsense.operators.sampling import keyed_split, with_folds
from revsense.sources.reviews import (
    is_accepted_train_row,
    label_names_map,
    load_reviews,
    stop_word_list,
)
from revsense.session import checkpoint_root, file_fingerprint, fresh_path
from revsense.sources.tables import read_table, table_path


def input_files(spark: SparkSession, tables_dir: str) -> str:
    """Names, sizes and times of the files that models are trained from; changes when a table does."""
    return repr([file_fingerprint(spark, table_path(tables_dir, t)) for t in ("labelled_reviews", "stop_words")])


# Where this application wrote each table of ``ReviewCorpus.written``.
_WRITTEN: dict = {}


class ReviewCorpus:
    """Labelled reviews with everything fitted on them.

    ``reviews`` replaces the table's reviews by other rows with the columns
    review_id (one row each), file_name, label and the text fields; stop words
    and label names still come from ``tables_dir``.
    """

    def __init__(
        self,
        spark: SparkSession,
        tables_dir: str,
        config: TrainConfig | None = None,
        reviews: DataFrame | None = None,
    ):
        self.spark = spark
        self.given_reviews = reviews
        self.tables_dir = tables_dir
        self.config = config or TrainConfig()
        self.fields = tuple(self.config.text_fields)
        self._own_tables: dict = {}
        checkpoint_root(spark)

    def written(self, name: str, settings: tuple, frame: Callable[[], DataFrame]) -> DataFrame:
        """A frame written to the shared work folder when first asked for, and read from there.

        Later jobs of the application on the same tables and settings read the
        same files; a table of given reviews belongs to this corpus alone.
        """
        if self.given_reviews is None:
            tables = _WRITTEN
            key = (id(self.spark.sparkContext), input_files(self.spark, self.tables_dir), name, settings)
        else:
            tables, key = self._own_tables, (name, settings)
        if key not in tables:
            path = fresh_path(self.spark, name)
            frame().write.parquet(path)
            tables[key] = path
        return self.spark.read.parquet(tables[key])

    # -- lookups (small, fixed tables) -------------------------------------------------
    @cached_property
    def label_names(self) -> dict:
        return label_names_map(read_table(self.spark, self.tables_dir, "label_names"))

    @cached_property
    def valid_labels(self) -> list:
        return sorted(self.label_names)

    @cached_property
    def stop_words(self) -> list:
        return stop_word_list(read_table(self.spark, self.tables_dir, "stop_words"))

    # -- reviews --------------------------------------------------------------------
    def select_reviews(self, where: Column | None = None) -> DataFrame:
        """One row per review_id of the reviews that meet a condition."""
        if self.given_reviews is None:
            return load_reviews(self.spark, self.tables_dir, where)
        return self.given_reviews if where is None else self.given_reviews.where(where)

    @cached_property
    def reviews(self) -> DataFrame:
        """One row per review_id, hash-partitioned on it."""
        return self.select_reviews()

    @cached_property
    def preparation(self) -> PipelineModel:
        c = self.config
        return feat.preparation(self.fields, self.stop_words, c.token_pattern, c.stem)

    @cached_property
    def prepared(self) -> DataFrame:
        """(review_id, file_name, label) and each field's terms, for every review."""
        cols = ["review_id", "file_name", "label"]

        def prepare() -> DataFrame:
            rows = self.reviews.select(*cols, *self.fields)
            return feat.prepare_with(self.preparation, rows, "review_id", self.fields, self.config.stem, cols)

        return self.written("prepared_reviews", self._text_settings, prepare)

    @property
    def _text_settings(self) -> tuple:
        return self.fields, self.config.token_pattern, self.config.stem

    @cached_property
    def stems(self) -> DataFrame:
        """The stem dictionary (token, stem) of the most frequent tokens; bundles keep it to tell what words a term stands for."""

        def fit() -> DataFrame:
            kept = feat.preparation(self.fields, self.stop_words, self.config.token_pattern, stem=False)
            # Copies of a review may count twice here: the dictionary changes no term.
            rows = self.given_reviews or read_table(self.spark, self.tables_dir, "labelled_reviews")
            return feat.frequent_stems(feat.kept_tokens(kept.transform(rows.select(*self.fields)), self.fields))

        return self.written("stems", self._text_settings, fit)

    def terms(self, rows: DataFrame | None = None) -> DataFrame:
        """Long terms (review_id, file_name, label, field, terms)."""
        src = self.prepared if rows is None else rows
        return feat.long_terms(src, "review_id", self.fields, extra=("file_name", "label"))

    def _with_sides(self, rows: DataFrame) -> DataFrame:
        c = self.config
        rows = keyed_split(rows, "review_id", c.seed, c.train_percent)
        return with_folds(rows, "review_id", c.seed, c.num_folds)

    @cached_property
    def sides(self) -> DataFrame:
        """Accepted train rows (unprepared) with their split side and fold."""
        return self._with_sides(self.select_reviews(is_accepted_train_row(self.valid_labels)))

    @cached_property
    def accepted(self) -> DataFrame:
        """Prepared accepted train rows with their split side and fold."""
        return self._with_sides(self.prepared.where(is_accepted_train_row(self.valid_labels)))

    def fit_rows(self, fit_on: str = "all") -> DataFrame:
        """Rows the vocabulary, IDF and dictionary are fitted on."""
        if fit_on == "all":
            return self.accepted
        if fit_on == "train":
            return self.accepted.where(F.col("side") == "train")
        raise ValueError("fit_on is 'all' (every accepted train row) or 'train'")

    # -- fitted pieces --------------------------------------------------------------
    def vocabulary(self, fit_on: str = "all") -> feat.Vocabulary:
        key = f"_vocab_{fit_on}"
        if key not in self.__dict__:
            c = self.config
            self.__dict__[key] = feat.fit_vocabulary(
                self.terms(self.fit_rows(fit_on)), "review_id", self.fields, c.vocab_size, c.min_df
            )
        return self.__dict__[key]

    def dictionary(self, fit_on: str = "all") -> DataFrame:
        """(label, label_index, rows); needs no text preparation."""
        rows = self.sides if fit_on == "all" else self.sides.where(F.col("side") == "train")
        return label_dictionary(rows, "label")

    def labels(self, fit_on: str = "all") -> list:
        key = f"_labels_{fit_on}"
        if key not in self.__dict__:
            self.__dict__[key] = dictionary_labels(self.dictionary(fit_on))
        return self.__dict__[key]

    def vector_model(self, fit_on: str = "all") -> PipelineModel:
        key = f"_vectors_{fit_on}"
        if key not in self.__dict__:
            self.__dict__[key] = feat.vector_model(self.vocabulary(fit_on))
        return self.__dict__[key]

    def features_model(self, fit_on: str = "all") -> PipelineModel:
        """Preparation plus vectors: raw title and review in, ``features`` out."""
        return PipelineModel(list(self.preparation.stages) + list(self.vector_model(fit_on).stages))

    def vectors(self, rows: DataFrame, fit_on: str = "all") -> DataFrame:
        """Prepared rows with ``features`` and ``label_index``."""
        labels = self.labels(fit_on)
        out = self.vector_model(fit_on).transform(rows)
        return out.withColumn("label_index", encode_label("label", labels))

    def training_frame(self, fit_on: str = "all") -> DataFrame:
        """(review_id, features, label, fold) for the training side."""

        def vectors() -> DataFrame:
            rows = self.accepted.where(F.col("side") == "train")
            return self.vectors(rows, fit_on).select(
                "review_id", "features", F.col("label_index").cast("double").alias("label"), "fold"
            )

        return self.written("training_frame", (repr(self.config), fit_on), vectors)

    def test_rows(self) -> DataFrame:
        return self.prepared.where(F.col("file_name") == TEST_FILE)

    def heldout_rows(self) -> DataFrame:
        return self.accepted.where(F.col("side") == "heldout")
