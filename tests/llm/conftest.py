import pytest


@pytest.fixture(scope="session")
def stored(spark, tmp_path_factory):
    """Write rows as one Parquet folder of a new data folder and return that folder."""

    def write(**tables):
        folder = tmp_path_factory.mktemp("data")
        for name, (rows, schema) in tables.items():
            spark.createDataFrame(rows, schema).repartition(3).write.parquet(str(folder / f"{name}.parquet"))
        return str(folder)

    return write
