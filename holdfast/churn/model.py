"""Churn model that bundles a feature encoder and a tree ensemble for persistence and scoring."""

from dataclasses import asdict, dataclass
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.churn.trees import TREE_SCHEMA, FeatureBatch, Node, Tree, predict_margins
from holdfast.features.encoding import Encoder, Feature
from holdfast.functions.values import sigmoid
from holdfast.operators.frames import TooLargeError, create_small_dataframe
from holdfast.sources.schemas import SchemaError
from holdfast.sources.tables import Table

# Limit the model size because it is serialized and sent to every scoring task.
MAX_TREES = 20_000
MAX_MODEL_BYTES = 64 * 1024 * 1024


@dataclass(frozen=True)
class ChurnModel:
    """Boosted trees whose leaf values sum to the log-odds of churn."""

    encoder: Encoder
    trees: tuple[Tree, ...]

    @classmethod
    def from_trees(
        cls, trees_df: DataFrame, encoder: Encoder | None = None
    ) -> "ChurnModel":
        """Build a model from one row per tree. Without an encoder, features are left unscaled."""
        arrow_table = trees_df.select("tree_id", "nodes").limit(MAX_TREES + 1).toArrow()
        if arrow_table.num_rows > MAX_TREES or arrow_table.nbytes > MAX_MODEL_BYTES:
            raise TooLargeError(
                f"a model may have {MAX_TREES:,} trees, {MAX_MODEL_BYTES:,} bytes"
            )
        node_lists = arrow_table.sort_by("tree_id")["nodes"].combine_chunks()
        nodes = map(
            Node,
            *[node_lists.flatten().field(name).to_pylist() for name in Node._fields],
        )
        trees = tuple(
            list(islice(nodes, size)) for size in node_lists.value_lengths().to_pylist()
        )
        return cls(
            encoder
            or Encoder(tuple(map(Feature.from_name, _get_split_features(trees)))),
            trees,
        )

    @classmethod
    def load(cls, table: Table) -> "ChurnModel":
        version = table.version()
        trees_df = table.read(version)
        features = tuple(Feature(**fields) for fields in version.notes["features"])
        return cls.from_trees(trees_df, Encoder(features))

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> "ChurnModel":
        """Load a model written by ``save``, falling back to plain Parquet with one row per tree."""
        table = Table(spark, location)
        if table.exists():
            return cls.load(table)
        return cls.from_trees(spark.read.schema(TREE_SCHEMA).parquet(location))

    def save(self, table: Table) -> None:
        """Overwrite any saved model, publishing the trees and encoder as a single table version."""
        rows = [
            (tree_id, list(map(Node._asdict, tree)))
            for tree_id, tree in enumerate(self.trees)
        ]
        features = [asdict(feature) for feature in self.encoder.features]
        table.replace(
            create_small_dataframe(table.spark, rows, TREE_SCHEMA).coalesce(1),
            features=features,
        )

    @property
    def split_features(self) -> list[Feature]:
        """Features used in at least one split, sorted by name."""
        features_by_name = {feature.name: feature for feature in self.encoder.features}
        return [features_by_name[name] for name in _get_split_features(self.trees)]

    def check_columns(self, users: DataFrame) -> None:
        available = {name.lower() for name in users.columns}
        missing = sorted(
            {feature.column.lower() for feature in self.encoder.features} - available
        )
        if missing:
            raise SchemaError(
                f"the snapshot lacks columns of the model: {', '.join(missing)}"
            )

    def score(self, users: DataFrame, output_col: str = "churn_proba") -> DataFrame:
        """Add a churn probability column without a shuffle."""
        self.check_columns(users)
        trees = self.trees
        split_encoder = Encoder(tuple(self.split_features))

        # Use a vectorized UDF: thousands of splits exceed the method size limit in Spark codegen.
        @F.arrow_udf("double")
        def margin_udf(inputs: pa.Array) -> pa.Array:
            return pa.array(predict_margins(trees, FeatureBatch(inputs, split_encoder)))

        return users.withColumn(
            output_col, sigmoid(margin_udf(split_encoder.design.inputs()))
        )


def _get_split_features(trees: tuple[Tree, ...]) -> list[str]:
    return sorted({node.feature for tree in trees for node in tree} - {None})
