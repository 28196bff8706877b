"""Helpers for building small test inputs and comparing results."""

import functools
import json
import math
import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from arpent.functions import topology


class SampleDataset:
    """A directory of sample Parquet tables, exposed as Python rows, DuckDB views and job input."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder

    @functools.cache
    def rows(self, name, layer=None):
        rows = pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        return [row for row in rows if layer is None or row["layer"] == layer]

    def run(self, job):
        return job(self.spark, self.folder).collect()

    def sql(self, query):
        return self._database.sql(query)

    @functools.cached_property
    def _database(self):
        connection = duckdb.connect()
        for file in Path(self.folder).glob("*.parquet"):
            connection.read_parquet(str(file)).create_view(file.stem)
        return connection


def table(spark, schema_ddl, *rows):
    """Build a DataFrame from tuples, or from scalars for a single-column schema."""
    schema = StructType.fromDDL(schema_ddl)
    records = [
        dict(zip(schema.names, row if isinstance(row, tuple) else (row,)))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def layer(spark, *wkts, srid=2154, key="gid"):
    """Build a layer from WKT strings, with sequential IDs starting at 1."""
    df = table(spark, f"{key} bigint, geom string", *enumerate(wkts, 1))
    return df.withColumn("geom", topology.from_wkt("geom", srid))


def ring_wkt(x, y, width, height=None):
    """Return the WKT ring of an axis-aligned rectangle."""
    right = x + width
    top = y + (width if height is None else height)
    return f"({x} {y}, {right} {y}, {right} {top}, {x} {top}, {x} {y})"


def rectangle_wkt(x, y, width, height=None):
    return f"POLYGON ({ring_wkt(x, y, width, height)})"


def random_shapes(seed, count, span=30, points_only=False):
    """Generate small WKT geometries on an integer grid, so many touch exactly and many polygons are invalid."""
    rng = random.Random(seed)

    def generate_wkt():
        x = rng.randrange(span) - span // 2
        y = rng.randrange(span) - span // 2
        a, b, c, d, e, f, g = (
            f"{x + rng.randrange(6)} {y + rng.randrange(6)}" for _ in range(7)
        )
        candidates = [
            f"POINT ({a})",
            f"MULTIPOINT ({a}, {b})",
            f"LINESTRING ({a}, {b}, {c})",
            f"POLYGON (({a}, {b}, {c}, {d}, {a}))",
            f"POLYGON (({a}, {b}, {c}, {d}, {a}), ({e}, {f}, {g}, {e}))",
            f"MULTIPOLYGON ((({a}, {b}, {c}, {a})), (({e}, {f}, {g}, {e})))",
            f"GEOMETRYCOLLECTION (POLYGON (({a}, {b}, {c}, {a})), LINESTRING ({d}, {e}))",
        ]
        return candidates[0] if points_only else rng.choice(candidates)

    return [generate_wkt() for _ in range(count)]


def collect_shapes(df):
    """Collect the geometries of a DataFrame built by ``layer`` as plain dictionaries, keyed by ID."""
    return dict(zip(*df.toArrow().to_pydict().values()))


def feature(geom_type, coordinates, srid=None, **properties):
    """Serialize a GeoJSON feature to a single line."""
    geometry = geom_type and {"type": geom_type, "coordinates": coordinates}
    crs = (
        {"crs": {"type": "name", "properties": {"name": f"EPSG:{srid}"}}}
        if srid
        else {}
    )
    return json.dumps(
        {"type": "Feature", "properties": properties, "geometry": geometry} | crs
    )


def write_inbox_file(inbox, relative_path, *lines):
    """Write lines to ``<delivery>/<file name>`` under the inbox directory."""
    file = inbox / relative_path
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")


def values(df, *columns, by="gid"):
    """Collect the given columns sorted on ``by``, as tuples, or as scalars for a single column."""
    rows = df.orderBy(by).select(*columns).collect()
    return [row[0] if len(row) == 1 else tuple(row) for row in rows]


def texts(df, geom_col="geom", by="gid"):
    return values(df, topology.to_wkt(geom_col), by=by)


def assert_same_rows(actual, expected, tolerance=1e-6, relative=1e-11):
    """Assert that rows match regardless of order, comparing floats within a tolerance."""

    def get_match_key(row):
        return repr(["~" if isinstance(value, float) else value for value in row])

    def is_close(a, b):
        float_pairs = ((x, y) for x, y in zip(a, b) if isinstance(x, float))
        return all(
            math.isclose(x, y, rel_tol=relative, abs_tol=tolerance)
            for x, y in float_pairs
        )

    unmatched_by_key, unexpected = {}, []
    for row in expected:
        unmatched_by_key.setdefault(get_match_key(row), []).append(tuple(row))
    for row in map(tuple, actual):
        candidates = unmatched_by_key.get(get_match_key(row), [])
        match = next(
            (candidate for candidate in candidates if is_close(row, candidate)), None
        )
        if match is None:
            unexpected.append(row)
        else:
            candidates.remove(match)
    missing = [row for candidates in unmatched_by_key.values() for row in candidates]
    mismatches = {"unexpected": unexpected, "missing": missing}
    message = "\n".join(
        f"{len(rows)} {label}: {sorted(rows, key=repr)[:4]}"
        for label, rows in mismatches.items()
    )
    assert not unexpected and not missing, message


def get_final_plan(df):
    """Execute a query and return its final physical plan as a string."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_shuffle_stats(df):
    """Execute a query and return the column names and number of records written for each shuffle."""
    df.collect()
    stats = []
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        node_type = node.getClass().getSimpleName()
        if node_type == "ShuffleExchangeExec":
            stats.append(
                (
                    list(node.schema().fieldNames()),
                    node.metrics().apply("shuffleRecordsWritten").value(),
                )
            )
        if node_type == "AdaptiveSparkPlanExec":
            nodes.append(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            nodes.append(node.plan())
        else:
            nodes += [node.children().apply(i) for i in range(node.children().size())]
    return stats
