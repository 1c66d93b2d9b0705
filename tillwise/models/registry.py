"""Save and load fitted models as regular warehouse tables."""

from tillwise.models.linear import Weights
from tillwise.session import create_small_dataframe
from tillwise.sources.warehouse import Warehouse


def save_model(warehouse: Warehouse, name: str, weights: Weights) -> None:
    """Save a model to the table ``models/<name>``, with one row per term."""
    weights_df = create_small_dataframe(
        warehouse.spark, weights.items(), "term STRING, weight DOUBLE"
    )
    warehouse.table(f"models/{name}").replace(weights_df.coalesce(1))


def load_model(warehouse: Warehouse, name: str) -> Weights:
    """Load the latest model saved under ``name``."""
    return {
        row.term: row.weight
        for row in warehouse.table(f"models/{name}").read().collect()
    }
