import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def empty_corpus(data_root, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("empty_corpus")
    for name in ("documents", "labels", "benchmark", "pages", "embeddings"):
        pq.write_table(
            pq.read_schema(data_root / "sf0.001" / f"{name}.parquet").empty_table(),
            corpus_dir / f"{name}.parquet",
        )
    return str(corpus_dir)
