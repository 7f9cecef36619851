"""Nearest-neighbour queries over embeddings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rowcast.llm.queries.tables import EMBEDDINGS
from rowcast.llm.top_k import quantize, top_inner_products

SCALE = 1024
QUERY_STRIDE = 100
N_NEIGHBOURS = 10


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbours by inner product for each vector whose id is a multiple of 100."""
    vector = quantize("embedding", SCALE).alias("vector")
    vectors = EMBEDDINGS.read(spark, data_dir).select("vec_id", vector)
    queries = vectors.filter(col("vec_id") % QUERY_STRIDE == 0)
    return top_inner_products(queries, vectors, N_NEIGHBOURS)
