"""Small test corpora and brute-force reference helpers. All words and texts are synthetic."""

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCS = "doc_id long, text string"
SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>",
}
SYLLABLES = {
    "north": "sk vor ald en ru tha gri mund el ost".split(),
    "south": "la mi ño ca re ti ba lu sé po".split(),
    "east": "жа ко ли ми ну ра то ще да вы".split(),
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "node label other copies count row origin place key shard block score rank vector draw weight epoch n_tokens "
    "content payload offset length component_id id_key"
).split()


def to_arrow_table(rows, schema):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def frame(spark, rows, schema=DOCS):
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)


def with_conflicting_columns(df):
    extra_columns = [
        name for name in [*CONFLICTING_COLUMNS, "odd.name"] if name not in df.columns
    ]
    return df.withColumns(dict.fromkeys(extra_columns, lit("mine")))


def write_corpus(output_dir, **tables):
    for name, schema in SCHEMAS.items():
        pq.write_table(
            to_arrow_table(tables.get(name, []), schema), f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


def read_rows(data_dir, name, *columns):
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def collect_multiset(df):
    """Collect a DataFrame's rows into a multiset of tuples."""
    return Counter(map(tuple, df.collect()))


def generate_text(seed, n_words, lang="north"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


def find_component_min_ids(ids, edges):
    """Return the minimum non-null id in each row's connected component. `edges` holds pairs of row indices."""
    neighbours = [set() for _ in ids]
    for left, right in edges:
        neighbours[left].add(right)
        neighbours[right].add(left)
    min_ids = {}
    for start in range(len(ids)):
        if start not in min_ids:
            component, frontier = {start}, {start}
            while (
                frontier := set().union(*(neighbours[row] for row in frontier))
                - component
            ):
                component |= frontier
            min_ids |= dict.fromkeys(
                component,
                min(
                    (ids[row] for row in component if ids[row] is not None),
                    default=None,
                ),
            )
    return [min_ids[row] for row in range(len(ids))]
