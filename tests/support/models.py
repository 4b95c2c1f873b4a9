"""Helpers for building churn models from manually defined trees."""

from holdfast.churn.model import ChurnModel
from holdfast.churn.trees import Node
from holdfast.features.encoding import Encoder, Feature


def build_churn_model(*trees) -> ChurnModel:
    feature_names = sorted({node.feature for tree in trees for node in tree} - {None})
    return ChurnModel(Encoder(tuple(map(Feature.from_name, feature_names))), trees)


def build_stump(column: str, threshold: float, leaf_value: float) -> list[Node]:
    root = Node(f"num__{column}", threshold, 1, 2, 2, None, 2)
    return [root, Node.leaf(-leaf_value, 1), Node.leaf(leaf_value, 1)]
