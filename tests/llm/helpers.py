"""Small synthetic corpora and pure-Python helpers shared by the brute-force checks."""

import random

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOC_SCHEMA = "doc_id long, text string"
VECTOR_SCHEMA = "vec_id long, embedding array<double>"

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "node",
    "label",
    "number",
    "block",
    "start",
    "id",
    "ids",
    "count",
    "vector",
    "a.b",
)


def make_df_with_extra_columns(spark, rows, schema=DOC_SCHEMA, partitions=2):
    """Build a DataFrame from tuples and append all ``CONFLICTING_COLUMNS``, each filled with its own name."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array([name] * len(rows), pa.string()))
    return spark.createDataFrame(table).repartition(partitions)


def assert_extra_columns_preserved(rows):
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )


def assert_runs_no_python(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        node in plan for node in ("EvalPython", "InPandas", "InArrow", "ExistingRDD")
    )


def generate_text(seed, num_words=60):
    """Generate deterministic sentences of synthetic words."""
    rng = random.Random(seed)
    syllables = "an er in on re st th ou ble ing lo ma".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return " ".join(
        " ".join(words[start : start + 10]).capitalize() + "."
        for start in range(0, num_words, 10)
    )


def find_connected_components(num_nodes, edges):
    """Return the connected component of each node as a set, indexed by node ID."""
    components = [{node} for node in range(num_nodes)]
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            for node in components[dst]:
                components[node] = components[src]
    return components
