"""Versioned model storage under `<warehouse>/models/<name>/`. Loading uses the latest version."""

from pyspark.ml.util import MLReadable, MLWritable

from bookmart.learning.features import BinnedModel
from bookmart.sources.files import literal_path
from bookmart.sources.warehouse import Warehouse


def save_model(
    warehouse: Warehouse, name: str, binned_model: BinnedModel[MLWritable]
) -> None:
    def write_artifacts(version_dir: str) -> None:
        binned_model.model.save(f"{version_dir}/model")
        warehouse.files.create_json(f"{version_dir}/edges.json", binned_model.edges)

    warehouse.files.create_edition(warehouse.path("models", name), write_artifacts)


def load_model[M: MLReadable](
    warehouse: Warehouse, name: str, model_class: type[M]
) -> BinnedModel[M]:
    version_dir = warehouse.files.newest_edition(warehouse.path("models", name))
    bin_edges = warehouse.files.read_json(f"{version_dir}/edges.json")
    return BinnedModel(
        model_class.load(literal_path(f"{version_dir}/model")), bin_edges
    )
