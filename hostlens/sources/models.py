"""Matrix factorization models, stored as Parquet tables of user and product factors."""

from dataclasses import dataclass
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col

from hostlens.sources.filesystem import to_qualified_uris
from hostlens.sources.tables import read_table, table_path


def get_vector_length(factors: DataFrame) -> int:
    """Return the length of the ``features`` vector in the first row, or 1 if the DataFrame is empty."""
    first_row = factors.select(array_size("features")).first()
    return first_row[0] if first_row else 1


@dataclass(frozen=True)
class FactorModel:
    """User and product factor vectors of length ``rank``. A user-product score is their dot product.

    ``users`` has ``user_id`` and ``features``; ``products`` has ``product_id`` and ``features``.
    """

    users: DataFrame
    products: DataFrame
    rank: int

    @classmethod
    def load(
        cls, spark: SparkSession, model_dir: str, rank: int | None = None
    ) -> "FactorModel":
        """Load ``user_factors.parquet`` and ``product_factors.parquet``, inferring ``rank`` if it is omitted."""
        users = read_table(spark, model_dir, "user_factors")
        products = read_table(spark, model_dir, "product_factors")
        return cls(users, products, rank or get_vector_length(products))

    def save(self, model_dir: str) -> "FactorModel":
        """Write both factor tables, overwriting any model in ``model_dir``, and return the reloaded model.

        Raises ``ValueError`` if the write would overwrite the model's own input files.
        """
        spark = self.users.sparkSession
        paths = [
            table_path(model_dir, "user_factors"),
            table_path(model_dir, "product_factors"),
        ]
        targets = tuple(urlparse(uri).path for uri in to_qualified_uris(spark, paths))
        if any(
            urlparse(uri).path.startswith(targets)
            for uri in self.users.inputFiles() + self.products.inputFiles()
        ):
            raise ValueError(
                f"saving to {model_dir} would destroy the model's own input"
            )
        for path, id_col, factors in zip(
            paths, ("user_id", "product_id"), (self.users, self.products)
        ):
            output_df = factors.select(
                col(id_col).cast("long"), col("features").cast("array<float>")
            )
            output_df.write.mode("overwrite").parquet(path)
        return FactorModel.load(spark, model_dir, self.rank)
