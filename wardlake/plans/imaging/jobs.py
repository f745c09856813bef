"""Select diagnoses for imaging and process the ``retinal_images`` dataset."""

from pyspark.sql import DataFrame, SparkSession

from wardlake.operators import imaging, pixels
from wardlake.operators.integrity import compute_object_digests
from wardlake.schemas import Partitioning, TableSpec
from wardlake.sources.datasets import read_dataset, read_datasets
from wardlake.sources.namespace import DERIVED, open_namespace
from wardlake.sources.scratch import materialize, release_materialized


def retinopathy_conditions(
    spark: SparkSession, data_dir: str, ignore_case: bool = False
) -> DataFrame:
    """Return the diagnoses that mention retinopathy, with their patient IDs."""
    conditions = read_dataset(spark, data_dir, "conditions")
    return imaging.filter_by_phrase(conditions, "retinopathy", ignore_case).select(
        "patient_id", "condition_text"
    )


def build_retinal_image_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The diabetic retinopathy diagnoses of known patients, each with the prompt for its image."""
    return imaging.build_image_requests(
        *read_datasets(spark, data_dir, "conditions", "patients")
    )


def cross_modal_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join diagnosis codes to their images, and each image to its visit and findings."""
    dataset_names = ("retinal_images", "encounters", "conditions", "observations")
    return imaging.link_to_visits(*read_datasets(spark, data_dir, *dataset_names))


def image_dataset_split(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Deterministically split the images 80/10/10 into training, validation and test sets."""
    images = read_dataset(spark, data_dir, "retinal_images").select(
        "image_id", "minio_path", "diagnosis_code"
    )
    return imaging.assign_splits(images.distinct(), "image_id", seed)


def compute_image_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size and hash of each image object to detect empty and duplicate files."""
    return compute_object_digests(
        read_dataset(spark, data_dir, "retinal_images").select(
            "image_id", "minio_path", "content"
        )
    )


def retinal_training_set(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Decode, resize, scale and caption all images, write them partitioned by split, and return their metadata.

    The splits match ``image_dataset_split``. Missing or corrupt images are reported and get a null split.
    """
    images = read_dataset(spark, data_dir, "retinal_images")
    prepared = imaging.assign_splits(pixels.prepare_images(images), "image_id", seed)
    prepared = materialize(
        prepared.selectExpr(
            "* EXCEPT (split)", "if(status = 'ready', split, NULL) AS split"
        )
    )
    spec = TableSpec(
        "retinal_training_set",
        dict(prepared.dtypes),
        (Partitioning("by_split", "identity", "split"),),
    )
    table = open_namespace(spark, output_dir, DERIVED).ensure(spec)
    table.overwrite(prepared)
    release_materialized(prepared)
    return table.read().drop("channels", "pixels", "split")


def compute_image_set_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Fréchet distance between each generator version's images and the real ones, using ``embeddings``."""
    return pixels.compute_frechet_distances(read_dataset(spark, data_dir, "embeddings"))
