"""Model store: Naive Bayes versions kept as two ordinary tables.

``versions`` holds one statistics row per (model_name, version): logprior,
registration time, stage, training parameters and the input/output schema;
``weights`` holds one row per (model_name, version, token). A folder store
writes the weights first, into a fresh attempt folder, then claims the next
version number, and last writes the statistics row naming that attempt. Readers
list versions from the statistics table and read only the named attempt's
weights, so they never see a half-written version, and a save that failed midway
leaves files that are never read (nothing is deleted).

Several jobs may save at once. A saver writes its claim to a number and then
reads all claims to it. Of two savers, the one that read first may miss the
other's claim, but then the other sees its; so at most one of them finds itself
alone and takes the number. The others withdraw and try again. This needs a file
system that lists a file once it is written, and no locks.

The standard ``model_versions`` and ``model_weights`` tables form a read-only
store with the same shape.
"""

from __future__ import annotations

import json
import os
import random
import time
import uuid
from urllib.parse import quote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodlens.operators.bayes import NaiveBayesModel
from moodlens.sources.committed import is_missing_path
from moodlens.sources.tables import MODEL_VERSIONS, MODEL_WEIGHTS, table

VERSIONS_SCHEMA = T.StructType(list(MODEL_VERSIONS.fields) + [
    T.StructField("input_schema", T.StringType()),
    T.StructField("output_schema", T.StringType()),
    T.StructField("attempt", T.StringType()),
])
STAGES_SCHEMA = T.StructType([T.StructField("model_name", T.StringType()), T.StructField("version", T.IntegerType()),
                              T.StructField("stage", T.StringType()), T.StructField("decided", T.LongType())])
WEIGHTS_SCHEMA = "token string, weight double, model_name string, attempt string"
CLAIMS_SCHEMA = "withdrawn boolean, model_name string, version int, claim string"
# After so many tries the savers ahead count as failed, and their numbers stay unused.
_PATIENCE = 60

# Schemas recorded with every stored version: what scoring reads and returns.
SCORING_INPUT = T.StructType([T.StructField("text", T.StringType())])
SCORING_OUTPUT = T.StructType([T.StructField("text", T.StringType()),
                               T.StructField("label", T.IntegerType())])


class ModelVersionError(LookupError):
    """A requested model version is missing or has no weights."""


class ModelStore:
    """Versions and weights of named models."""

    def __init__(self, spark: SparkSession, versions: DataFrame, weights: DataFrame,
                 folder: str | None = None, extends: "ModelStore | None" = None):
        self.spark = spark
        self._extends = extends
        self._versions = versions
        self._weights = weights
        self.folder = folder

    # ------------------------------------------------------------ opening

    @classmethod
    def from_tables(cls, spark: SparkSession, root: str) -> "ModelStore":
        """The read-only store formed by ``model_versions`` and ``model_weights`` under root."""
        return cls(spark, table(spark, root, "model_versions"), table(spark, root, "model_weights"))

    @classmethod
    def at(cls, spark: SparkSession, folder: str, extends: "ModelStore | None" = None) -> "ModelStore":
        """A writable store in ``folder`` (created on first save).

        It also shows the versions of the store it extends, which stays as it is.
        """
        return cls(spark, None, None, folder=folder, extends=extends)

    def _write(self, rows: DataFrame, sub: str, **key) -> None:
        """Write rows into a folder of their own, so that writers never share a commit."""
        folder = [f"{name}={quote(str(value), safe='')}" for name, value in key.items()]
        rows.write.mode("append").parquet(os.path.join(self.folder, sub, *folder))

    def _read(self, sub: str, schema: T.StructType | str) -> DataFrame:
        path = os.path.join(self.folder, sub)
        try:
            found = self.spark.read.schema(schema).option("basePath", path).parquet(path)
            found.schema  # resolves the path
        except AnalysisException as e:
            if is_missing_path(e):
                return self.spark.createDataFrame([], schema)
            raise
        return found

    def versions(self) -> DataFrame:
        if self.folder is None:
            return self._versions
        found = self._read("versions", VERSIONS_SCHEMA).select(*VERSIONS_SCHEMA.fieldNames())
        if self._extends:
            found = found.unionByName(self._extends.versions(), allowMissingColumns=True)
        decided = (self._read("stages", STAGES_SCHEMA).groupBy("model_name", "version")
                   .agg(F.max_by("stage", "decided").alias("now")))
        return (found.join(decided, ["model_name", "version"], "left").withColumn("stage", F.coalesce("now", "stage"))
                .select(*VERSIONS_SCHEMA.fieldNames()))

    def weights(self) -> DataFrame:
        if self.folder is not None:
            committed = self.versions().select("model_name", "version", "attempt")
            own = (self._read("weights", WEIGHTS_SCHEMA).join(committed, ["model_name", "attempt"])
                   .select(*MODEL_WEIGHTS.fieldNames()))
            return own.unionByName(self._extends.weights()) if self._extends else own
        return self._weights

    # ------------------------------------------------------------ reading

    def version_row(self, name: str, version: int):
        rows = (self.versions().where((F.col("model_name") == name) & (F.col("version") == version))
                .limit(1).collect())
        if not rows:
            raise ModelVersionError(f"model {name!r} version {version} is not registered")
        return rows[0]

    def version_weights(self, name: str, version: int) -> DataFrame:
        return (self.weights().where((F.col("model_name") == name) & (F.col("version") == version))
                .select("token", "weight"))

    def load(self, name: str, version: int) -> NaiveBayesModel:
        """Load one version for scoring; fail when it or its weights are missing."""
        w = self.version_weights(name, version)
        n_weights = w.agg(F.count(F.lit(1))).scalar()
        rows = (self.versions().where((F.col("model_name") == name) & (F.col("version") == version))
                .select("logprior", n_weights.alias("n")).limit(1).collect())
        if not rows:
            raise ModelVersionError(f"model {name!r} version {version} is not registered")
        row, n = rows[0], rows[0]["n"]
        if n == 0:
            raise ModelVersionError(f"model {name!r} version {version} has no stored weights")
        return NaiveBayesModel(weights=w, logprior=float(row["logprior"]), name=name,
                               version=int(version), n_tokens=n)

    def load_table(self, name: str, version: int) -> DataFrame:
        """model_name, version, token, weight, logprior of one validated version."""
        model = self.load(name, version)
        return model.weights.select(
            F.lit(name).alias("model_name"), F.lit(int(version)).alias("version"),
            "token", "weight", F.lit(model.logprior).alias("logprior"))

    def production_version(self, name: str) -> int:
        rows = (self.versions().where((F.col("model_name") == name) & (F.col("stage") == "production"))
                .agg(F.max("version").alias("v")).collect())
        if not rows or rows[0]["v"] is None:
            raise ModelVersionError(f"model {name!r} has no production version")
        return int(rows[0]["v"])

    def next_version(self, name: str) -> int:
        row = self.versions().where(F.col("model_name") == name).agg(F.max("version").alias("v")).first()
        return 1 if row is None or row["v"] is None else int(row["v"]) + 1

    def versions_with_weights(self) -> DataFrame:
        """Every registered version with has_weights (true when it holds weight rows)."""
        present = self.weights().select("model_name", "version").distinct().withColumn("_w", F.lit(True))
        return (self.versions().join(present, ["model_name", "version"], "left")
                .withColumn("has_weights", F.coalesce(F.col("_w"), F.lit(False))).drop("_w"))

    # ------------------------------------------------------------ writing

    def set_stage(self, name: str, version: int, stage: str) -> None:
        """Record a new stage of a version; the latest decision counts."""
        decision = self.spark.createDataFrame([(name, version, stage, time.time_ns())], STAGES_SCHEMA)
        self._write(decision.coalesce(1), "stages", decision=uuid.uuid4().hex)

    def _claim(self, name: str) -> int:
        """A version number that no other saver gets."""
        for tries in range(2 * _PATIENCE):
            claims = self._read("claims", CLAIMS_SCHEMA).where(F.col("model_name") == name)
            version = self.next_version(name)
            if tries >= _PATIENCE:
                version = max(version, (claims.agg(F.max("version")).first()[0] or 0) + 1)
            mine = uuid.uuid4().hex

            def write(withdrawn: bool) -> None:
                self._write(self.spark.createDataFrame([(withdrawn,)], "withdrawn boolean").coalesce(1), "claims",
                            model_name=name, version=version, claim=mine)

            write(False)
            rivals = (self._read("claims", CLAIMS_SCHEMA)
                      .where((F.col("model_name") == name) & (F.col("version") == version) & (F.col("claim") != mine))
                      .groupBy("claim").agg(F.bool_or("withdrawn").alias("withdrawn")).where("not withdrawn"))
            if rivals.isEmpty():
                return version
            write(True)
            time.sleep(random.uniform(0.1, 1.0))
        raise TimeoutError(f"no free version number for model {name!r}")

    def save(self, name: str, fitted: DataFrame, logprior: float, params: dict | None = None,
             stage: str = "staging") -> int:
        """Store ``fitted`` (token, weight) as the next version of ``name``; return it.

        The version becomes visible when its statistics row is written, after
        its weights. Savers at the same time get different versions.
        """
        if self.folder is None:
            raise PermissionError("this store is read-only")
        attempt = uuid.uuid4().hex
        self._write(fitted.select("token", F.col("weight").cast("double").alias("weight")), "weights",
                    model_name=name, attempt=attempt)
        version = self._claim(name)
        stats = self.spark.createDataFrame(
            [(float(logprior), stage, json.dumps(params or {}, sort_keys=True), SCORING_INPUT.json(),
              SCORING_OUTPUT.json(), attempt)],
            "logprior double, stage string, params string, input_schema string, output_schema string, attempt string")
        self._write(stats.withColumn("registered_at", F.current_timestamp()).coalesce(1), "versions",
                    model_name=name, version=version)
        return version
