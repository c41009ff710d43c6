"""Named point and clustering queries over a folder of input tables.

Each function takes ``(spark, root)``, where ``root`` holds the input tables
as ``<name>.parquet``, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import kmeans as km
from tessera.operators import points as pts
from tessera.plans import clustering
from tessera.session import work_dir
from tessera.sources import files
from tessera.sources.tables import read_table, table_path

TOL = 0.1
MAX_ROUNDS = 100
CLUSTER_COUNTS = range(2, 17)


def _parsed(spark: SparkSession, root: str) -> DataFrame:
    return pts.parse_points(read_table(spark, root, "point_records"))


def _table(spark: SparkSession, root: str) -> DataFrame:
    return pts.load_points(_parsed(spark, root))


def _points(spark: SparkSession, root: str) -> DataFrame:
    return pts.vector_view(_table(spark, root))


def _initial(spark: SparkSession, root: str) -> km.Centers:
    return km.collect_centers(clustering.seed_centers(read_table(spark, root, "initial_centers")))


def parse_point_records(spark: SparkSession, root: str) -> DataFrame:
    """Every record with its status and, when ok, its ten values."""
    return _parsed(spark, root).select("rec_key", "seq", "status", "features")


def point_record_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Rejected records with reason, written to a quarantine folder."""
    path = work_dir(spark, "point_quarantine")
    return files.stage_parquet(spark, pts.point_rejects(_parsed(spark, root)), path, reuse=False)


def point_reject_counts(spark: SparkSession, root: str) -> DataFrame:
    """Records per status; always the five statuses."""
    return pts.point_status_counts(_parsed(spark, root))


def load_points_table(spark: SparkSession, root: str) -> DataFrame:
    """Replace a points table from the records; returns it read back."""
    base = work_dir(spark, "points_table")
    return clustering.load_points_table(
        spark, read_table(spark, root, "point_records"), base + "/points", base + "/rejects"
    )


def points_vector_view(spark: SparkSession, root: str) -> DataFrame:
    """The written points table read back as ten-value vectors."""
    return pts.vector_view(load_points_table(spark, root))


def upsert_point_cells(spark: SparkSession, root: str) -> DataFrame:
    """Merged table written as a new version; the base table is left unchanged."""
    base = work_dir(spark, "points_upsert")
    table = clustering.load_points_table(
        spark, read_table(spark, root, "point_records"), base + "/v0", base + "/rejects"
    )
    cells = read_table(spark, root, "point_cells")
    files.write_parquet(pts.cell_rejects(cells), base + "/cell_rejects")
    return files.stage_parquet(spark, pts.upsert_cells(table, cells), base + "/v1", reuse=False)


def point_cell_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Distinct invalid cell writes with the reason, written to a quarantine folder."""
    path = work_dir(spark, "cell_quarantine")
    return files.stage_parquet(spark, pts.cell_rejects(read_table(spark, root, "point_cells")), path, reuse=False)


def lookup_points_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Points-table rows for the keys that cell writes name (each once)."""
    return pts.lookup_rows(_table(spark, root), read_table(spark, root, "point_cells"))


def seed_centers_table(spark: SparkSession, root: str) -> DataFrame:
    """Centers keyed by number; the centers table is written with both families."""
    centers = clustering.seed_centers(read_table(spark, root, "initial_centers"))
    clustering.write_centers_table(centers, work_dir(spark, "centers_table"))
    return centers


def init_centers_seeded(spark: SparkSession, root: str) -> DataFrame:
    """Eight starting centers chosen by the MD5 of ``100:rec_key``."""
    return km.init_centers(_points(spark, root), 8, 100)


def center_distances(spark: SparkSession, root: str) -> DataFrame:
    """RMS distance from every point to every starting center."""
    return km.center_distances(_points(spark, root), _initial(spark, root))


def assign_nearest_center(spark: SparkSession, root: str) -> DataFrame:
    """Each point with its nearest starting center (ties to the lowest cid)."""
    return km.assign_nearest(_points(spark, root), _initial(spark, root))


def _means(spark: SparkSession, root: str) -> DataFrame:
    centers = _initial(spark, root)
    assigned = km.assign_nearest(_points(spark, root), centers, keep=["features"])
    return km.cluster_means(assigned, len(centers[0][1]))


def cluster_means(spark: SparkSession, root: str) -> DataFrame:
    """Element-wise mean of the points assigned to each starting center."""
    return _means(spark, root)


def _shifts(spark: SparkSession, root: str) -> DataFrame:
    return km.center_shifts(_means(spark, root), km.centers_frame(spark, _initial(spark, root)))


def center_shifts(spark: SparkSession, root: str) -> DataFrame:
    """How far each cluster mean lies from its starting center."""
    return _shifts(spark, root)


def moved_centers(spark: SparkSession, root: str) -> DataFrame:
    """Centers whose mean moved strictly more than the threshold."""
    return km.moved_centers(_shifts(spark, root), TOL)


def count_moved_centers(spark: SparkSession, root: str) -> DataFrame:
    """The number of centers that moved in the first round."""
    return km.count_moved(km.moved_centers(_shifts(spark, root), TOL))


def kmeans_step(spark: SparkSession, root: str) -> DataFrame:
    """One round from the starting centers: new center, moved flag, points per center."""
    return km.kmeans_step(_points(spark, root), _initial(spark, root), TOL)


def _run(spark: SparkSession, root: str, tol: float = TOL, max_rounds: int = MAX_ROUNDS) -> km.KMeansRun:
    return km.kmeans(_points(spark, root), _initial(spark, root), tol, max_rounds)


def kmeans_converge(spark: SparkSession, root: str) -> DataFrame:
    """Cluster from the starting centers until no center moves (at most 100 rounds)."""
    return _run(spark, root).result(spark)


def kmeans_small_tol(spark: SparkSession, root: str) -> DataFrame:
    """As ``kmeans_converge`` with a movement threshold of 0.001."""
    return _run(spark, root, tol=0.001).result(spark)


def kmeans_capped_rounds(spark: SparkSession, root: str) -> DataFrame:
    """As ``kmeans_converge`` but stopping after two rounds, reporting whether it settled."""
    return _run(spark, root, max_rounds=2).result(spark)


def kmeans_round_history(spark: SparkSession, root: str) -> DataFrame:
    """Centers moved in each round of the clustering run."""
    return _run(spark, root).history_frame(spark)


def kmeans_cost_by_round(spark: SparkSession, root: str) -> DataFrame:
    """``(round, n_moved, sse)`` of the clustering run: the total squared RMS
    distance of the points to their assigned centers in each round."""
    return _run(spark, root).cost_frame(spark)


def final_cluster_assignments(spark: SparkSession, root: str) -> DataFrame:
    """Each point with its nearest final center."""
    run = _run(spark, root)
    return km.assign_nearest(_points(spark, root), run.centers)


def cluster_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per final cluster: size, sum of squared distances and farthest distance."""
    run = _run(spark, root)
    assigned = km.assign_nearest(_points(spark, root), run.centers)
    return km.cluster_quality(assigned, [cid for cid, _ in run.centers])


def resume_kmeans_after_stop(spark: SparkSession, root: str) -> DataFrame:
    """Run one round, stop, then resume from the saved state to the end."""
    points = _points(spark, root)
    start = _initial(spark, root)
    state = work_dir(spark, "kmeans_state")
    km.kmeans(points, start, TOL, MAX_ROUNDS, state_dir=state, round_budget=1)
    return km.kmeans(points, start, TOL, MAX_ROUNDS, state_dir=state).result(spark)


def _updated(spark: SparkSession, root: str) -> DataFrame:
    return pts.upsert_cells(_table(spark, root), read_table(spark, root, "point_cells"))


def cluster_after_cell_updates(spark: SparkSession, root: str) -> DataFrame:
    """Cluster the complete rows of the table after the cell writes are merged."""
    merged = _updated(spark, root).where("complete")
    points = merged.select("rec_key", pts.to_vector(F.col("Area"), F.col("Property")).alias("features"))
    return km.kmeans(points, _initial(spark, root), TOL, MAX_ROUNDS).result(spark)


def classify_updated_points(spark: SparkSession, root: str) -> DataFrame:
    """Assign the points changed by valid cell writes to the clusters of the loaded points."""
    model = _run(spark, root).centers
    cells = read_table(spark, root, "point_cells")
    touched = pts.classify_cells(cells).where(F.col("reason").isNull()).select("rec_key")
    merged = _updated(spark, root).where("complete").join(touched, "rec_key", "left_semi")
    points = merged.select("rec_key", pts.to_vector(F.col("Area"), F.col("Property")).alias("features"))
    return km.assign_nearest(points, model)


def compare_cluster_counts(spark: SparkSession, root: str) -> DataFrame:
    """How well 2 to 16 clusters fit the points: ``(k, rounds, converged, sse, smallest_cluster)``.

    Every k starts from the first k of the same seeded order, and all runs
    share one scan of the points a round.
    """
    points = _points(spark, root)
    first = km.collect_centers(km.init_centers(points, max(CLUSTER_COUNTS), 100))
    runs = km.kmeans_many(points, {k: first[:k] for k in CLUSTER_COUNTS if k <= len(first)}, TOL, MAX_ROUNDS)
    rows = [(k, run.rounds, run.converged, run.costs[-1], min(run.n_points.values())) for k, run in runs.items()]
    return spark.createDataFrame(rows, "k int, rounds int, converged boolean, sse double, smallest_cluster bigint")


def cluster_membership_changes(spark: SparkSession, root: str) -> DataFrame:
    """Points whose cluster is new or different once the cell writes are merged and all is clustered again."""
    start = _initial(spark, root)
    base = work_dir(spark, "membership_changes")
    # Both are read by a clustering and by the assignment after it: records are parsed once, cells merged once.
    table = files.stage_parquet(spark, _table(spark, root), f"{base}/table", reuse=False)
    merged = pts.upsert_cells(table, read_table(spark, root, "point_cells")).where("complete")
    before, after = pts.vector_view(table), files.stage_parquet(spark, pts.vector_view(merged), f"{base}/merged", reuse=False)
    old, new = (km.assign_nearest(points, km.kmeans(points, start, TOL, MAX_ROUNDS).centers) for points in (before, after))
    both = new.select("rec_key", F.col("cid").alias("new_cid")).join(old.select("rec_key", F.col("cid").alias("old_cid")), "rec_key", "left")
    return both.where(~F.col("new_cid").eqNullSafe(F.col("old_cid"))).select("rec_key", "old_cid", "new_cid")


def cluster_point_records(spark: SparkSession, root: str) -> DataFrame:
    """The whole clustering job with k = 8, seed = 100."""
    base = work_dir(spark, "cluster_job")
    return clustering.cluster_point_records(
        spark, table_path(root, "point_records"), base + "/points", base + "/centers", 8
    )


# Reference SQL (DuckDB dialect) for the queries whose result plain SQL can
# state; the input tables are views named after them. Used by the tests.
# Distances are unrolled over the ten dimensions, summed left to right.


def _sum_of_squares(a: str, b: str, dim: int = 10) -> str:
    return " + ".join(f"({a}[{i}] - {b}[{i}]) * ({a}[{i}] - {b}[{i}])" for i in range(1, dim + 1))


_NUMBER_RE = "[+-]?(([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)"

_PARSED_CTE = f"""
stripped AS (SELECT rec_key, seq, source_file, line, regexp_replace(line, ' +$', '') AS t FROM point_records),
fields AS (SELECT *, string_split(t, ' ') AS f FROM stripped),
vals AS (SELECT *, list_transform(f[1:10], lambda x: TRY_CAST(x AS DOUBLE)) AS v FROM fields),
parsed AS (
  SELECT rec_key, seq, source_file, line,
    CASE WHEN t = '' THEN 'blank'
         WHEN len(list_filter(f, lambda x: NOT regexp_full_match(x, '{_NUMBER_RE}'))) > 0 THEN 'bad_number'
         WHEN len(f) < 10 THEN 'too_few_fields'
         WHEN len(list_filter(v, lambda x: x IS NULL OR isnan(x) OR isinf(x))) > 0 THEN 'non_finite'
         ELSE 'ok' END AS status,
    v
  FROM vals
),
parsed_points AS (SELECT rec_key, seq, status, CASE WHEN status = 'ok' THEN v END AS features FROM parsed),
latest AS (
  SELECT rec_key, arg_max(features, seq) AS features, max(seq) AS seq
  FROM parsed_points WHERE status = 'ok' GROUP BY rec_key
),
points_table AS (
  SELECT rec_key,
    {{'X1': features[1], 'X5': features[2], 'X6': features[3], 'Y1': features[4], 'Y2': features[5]}} AS Area,
    {{'X2': features[6], 'X3': features[7], 'X4': features[8], 'X7': features[9], 'X8': features[10]}} AS Property,
    seq
  FROM latest
),
points AS (SELECT rec_key, features FROM latest),
centers AS (
  SELECT CAST(regexp_extract(center_key, '^center([0-9]+)$', 1) AS INTEGER) AS cid, center_key, features
  FROM initial_centers
),
distances AS (
  SELECT p.rec_key, c.cid, sqrt(({_sum_of_squares('p.features', 'c.features')}) / 10.0) AS distance
  FROM points p, centers c
),
nearest AS (
  SELECT rec_key, cid, distance FROM (
    SELECT *, row_number() OVER (PARTITION BY rec_key ORDER BY distance, cid) AS rn FROM distances
  ) WHERE rn = 1
),
means AS (
  SELECT n.cid, [{", ".join(f"avg(p.features[{i}])" for i in range(1, 11))}] AS features, count(*) AS n_points
  FROM nearest n JOIN points p USING (rec_key) GROUP BY n.cid
),
shifts AS (
  SELECT m.cid, c.features AS old_features, m.features AS new_features,
         sqrt(({_sum_of_squares('m.features', 'c.features')}) / 10.0) AS shift
  FROM means m JOIN centers c USING (cid)
)
"""

PARSE_POINT_RECORDS_SQL = "WITH" + _PARSED_CTE + "SELECT rec_key, seq, status, features FROM parsed_points"

POINT_RECORD_REJECTS_SQL = (
    "WITH" + _PARSED_CTE + "SELECT rec_key, seq, source_file, line, status AS reason FROM parsed WHERE status <> 'ok'"
)

POINT_REJECT_COUNTS_SQL = (
    "WITH" + _PARSED_CTE
    + """SELECT s.status, CAST(coalesce(c.n, 0) AS BIGINT) AS n_records
FROM (VALUES ('ok', 0), ('blank', 1), ('bad_number', 2), ('too_few_fields', 3), ('non_finite', 4)) s(status, o)
LEFT JOIN (SELECT status, count(*) AS n FROM parsed GROUP BY status) c USING (status) ORDER BY s.o"""
)

LOAD_POINTS_TABLE_SQL = "WITH" + _PARSED_CTE + "SELECT rec_key, Area, Property, seq FROM points_table"

POINTS_VECTOR_VIEW_SQL = "WITH" + _PARSED_CTE + "SELECT rec_key, features FROM points"

LOOKUP_POINTS_BY_KEY_SQL = (
    "WITH" + _PARSED_CTE
    + "SELECT rec_key, Area, Property, seq FROM points_table WHERE rec_key IN (SELECT rec_key FROM point_cells)"
)

SEED_CENTERS_TABLE_SQL = "WITH" + _PARSED_CTE + "SELECT cid, center_key, features FROM centers"

INIT_CENTERS_SEEDED_SQL = (
    "WITH" + _PARSED_CTE
    + """SELECT CAST(row_number() OVER (ORDER BY d, rec_key) - 1 AS INTEGER) AS cid, rec_key, features
FROM (SELECT rec_key, features, md5('100:' || CAST(rec_key AS VARCHAR)) AS d FROM points
      ORDER BY d, rec_key LIMIT 8)"""
)

CENTER_DISTANCES_SQL = "WITH" + _PARSED_CTE + "SELECT rec_key, cid, distance FROM distances"

ASSIGN_NEAREST_CENTER_SQL = "WITH" + _PARSED_CTE + "SELECT rec_key, cid, distance FROM nearest"

CLUSTER_MEANS_SQL = "WITH" + _PARSED_CTE + "SELECT cid, features, n_points FROM means"

CENTER_SHIFTS_SQL = "WITH" + _PARSED_CTE + "SELECT cid, old_features, new_features, shift FROM shifts"

MOVED_CENTERS_SQL = "WITH" + _PARSED_CTE + "SELECT cid, new_features AS features, shift FROM shifts WHERE shift > 0.1"

COUNT_MOVED_CENTERS_SQL = "WITH" + _PARSED_CTE + "SELECT count(*) AS n_moved FROM shifts WHERE shift > 0.1"

KMEANS_STEP_SQL = (
    "WITH" + _PARSED_CTE
    + """SELECT c.cid,
       CASE WHEN s.shift > 0.1 THEN s.new_features ELSE c.features END AS features,
       coalesce(s.shift > 0.1, false) AS moved,
       CAST(coalesce(m.n_points, 0) AS BIGINT) AS n_points
FROM centers c LEFT JOIN shifts s USING (cid) LEFT JOIN means m USING (cid)"""
)

_CELLS_CTE = f"""
cells AS (
  SELECT *, TRY_CAST(value AS DOUBLE) AS num,
    CASE WHEN NOT ((family = 'Area' AND qualifier IN ('X1', 'X5', 'X6', 'Y1', 'Y2'))
                OR (family = 'Property' AND qualifier IN ('X2', 'X3', 'X4', 'X7', 'X8'))) THEN 'bad_column'
         WHEN value IS NULL THEN 'no_value'
         WHEN NOT regexp_full_match(value, '{_NUMBER_RE}') OR TRY_CAST(value AS DOUBLE) IS NULL
              OR isnan(TRY_CAST(value AS DOUBLE)) OR isinf(TRY_CAST(value AS DOUBLE)) THEN 'bad_value'
    END AS reason
  FROM point_cells
),
winners AS (
  SELECT rec_key, qualifier, num FROM (
    SELECT *, row_number() OVER (PARTITION BY rec_key, qualifier ORDER BY written_at DESC, value DESC) AS rn
    FROM cells WHERE reason IS NULL
  ) WHERE rn = 1
),
wide AS (
  SELECT rec_key, {", ".join(f"max(num) FILTER (WHERE qualifier = '{q}') AS {q}" for q in ('X1', 'X5', 'X6', 'Y1', 'Y2', 'X2', 'X3', 'X4', 'X7', 'X8'))}
  FROM winners GROUP BY rec_key
),
merged AS (
  SELECT coalesce(w.rec_key, b.rec_key) AS rec_key,
    {", ".join(f"coalesce(w.{q}, b.Area.{q}) AS {q}" for q in ('X1', 'X5', 'X6', 'Y1', 'Y2'))},
    {", ".join(f"coalesce(w.{q}, b.Property.{q}) AS {q}" for q in ('X2', 'X3', 'X4', 'X7', 'X8'))}
  FROM points_table b FULL OUTER JOIN wide w ON b.rec_key = w.rec_key
)
"""

POINT_CELL_REJECTS_SQL = (
    "WITH" + _CELLS_CTE
    + "SELECT DISTINCT rec_key, family, qualifier, value, written_at, reason FROM cells WHERE reason IS NOT NULL"
)

UPSERT_POINT_CELLS_SQL = (
    "WITH" + _PARSED_CTE + "," + _CELLS_CTE
    + """SELECT rec_key,
  {'X1': X1, 'X5': X5, 'X6': X6, 'Y1': Y1, 'Y2': Y2} AS Area,
  {'X2': X2, 'X3': X3, 'X4': X4, 'X7': X7, 'X8': X8} AS Property,
  (X1 IS NOT NULL AND X5 IS NOT NULL AND X6 IS NOT NULL AND Y1 IS NOT NULL AND Y2 IS NOT NULL AND
   X2 IS NOT NULL AND X3 IS NOT NULL AND X4 IS NOT NULL AND X7 IS NOT NULL AND X8 IS NOT NULL) AS complete
FROM merged"""
)


def _kmeans_rounds_cte(points: str, tol: float, rounds: int, centers: str = "centers") -> str:
    """CTEs ``c1`` … ``c<rounds>``: the centers after each round, with ``moved``
    and ``n_points``; ``c0`` is the start. Rounds after convergence change
    nothing, so unrolling a fixed number gives the same final centers."""
    sq = _sum_of_squares
    ctes = [f"c0 AS (SELECT cid, features, false AS moved, CAST(0 AS BIGINT) AS n_points FROM {centers})"]
    for r in range(1, rounds + 1):
        ctes.append(f"""n{r} AS (
  SELECT rec_key, cid FROM (
    SELECT p.rec_key, c.cid,
           row_number() OVER (PARTITION BY p.rec_key ORDER BY sqrt(({sq('p.features', 'c.features')}) / 10.0), c.cid) AS rn
    FROM {points} p, c{r - 1} c
  ) WHERE rn = 1
)""")
        ctes.append(f"""m{r} AS (
  SELECT n.cid, [{", ".join(f"avg(p.features[{i}])" for i in range(1, 11))}] AS features, count(*) AS n_points
  FROM n{r} n JOIN {points} p USING (rec_key) GROUP BY n.cid
)""")
        shift = f"sqrt(({sq('m.features', 'c.features')}) / 10.0)"
        ctes.append(f"""c{r} AS (
  SELECT c.cid, CASE WHEN {shift} > {tol} THEN m.features ELSE c.features END AS features,
         coalesce({shift} > {tol}, false) AS moved, CAST(coalesce(m.n_points, 0) AS BIGINT) AS n_points
  FROM c{r - 1} c LEFT JOIN m{r} m USING (cid)
)""")
    history = " UNION ALL ".join(
        f"SELECT {r} AS round, count(*) FILTER (WHERE moved) AS n_moved FROM c{r}" for r in range(1, rounds + 1)
    )
    every = " UNION ALL ".join(f"SELECT {r} AS round, cid, features FROM c{r}" for r in range(1, rounds + 1))
    ctes.append(f"all_rounds AS ({history})")
    ctes.append(f"all_centers AS ({every})")
    ctes.append(f"""run AS (
  SELECT coalesce(min(round) FILTER (WHERE n_moved = 0), {rounds}) AS rounds,
         min(round) FILTER (WHERE n_moved = 0) IS NOT NULL AS converged
  FROM all_rounds
)""")
    ctes.append("final_centers AS (SELECT a.cid, a.features FROM all_centers a, run WHERE a.round = run.rounds)")
    ctes.append(f"""final_assign AS (
  SELECT rec_key, cid, distance FROM (
    SELECT p.rec_key, c.cid, sqrt(({sq('p.features', 'c.features')}) / 10.0) AS distance,
           row_number() OVER (PARTITION BY p.rec_key ORDER BY sqrt(({sq('p.features', 'c.features')}) / 10.0), c.cid) AS rn
    FROM {points} p, final_centers c
  ) WHERE rn = 1
)""")
    ctes.append("""final_run AS (
  SELECT f.cid, f.features, CAST(coalesce(a.n, 0) AS BIGINT) AS n_points,
         CAST(run.rounds AS INTEGER) AS rounds, run.converged
  FROM final_centers f CROSS JOIN run
  LEFT JOIN (SELECT cid, count(*) AS n FROM final_assign GROUP BY cid) a USING (cid)
)""")
    return ",\n".join(ctes) + "\n"


def _kmeans_sql(select: str, tol: float = TOL, rounds: int = 30, points: str = "points", extra: str = "",
                centers: str = "centers") -> str:
    return "WITH" + _PARSED_CTE + "," + extra + _kmeans_rounds_cte(points, tol, rounds, centers) + select


KMEANS_CONVERGE_SQL = _kmeans_sql("SELECT cid, features, n_points, rounds, converged FROM final_run")

KMEANS_SMALL_TOL_SQL = _kmeans_sql("SELECT cid, features, n_points, rounds, converged FROM final_run", tol=0.001)

KMEANS_CAPPED_ROUNDS_SQL = _kmeans_sql("SELECT cid, features, n_points, rounds, converged FROM final_run", rounds=2)

KMEANS_ROUND_HISTORY_SQL = _kmeans_sql(
    "SELECT CAST(round AS INTEGER) AS round, CAST(n_moved AS BIGINT) AS n_moved FROM all_rounds, run WHERE round <= run.rounds"
)

FINAL_CLUSTER_ASSIGNMENTS_SQL = _kmeans_sql("SELECT rec_key, cid, distance FROM final_assign")

CLUSTER_QUALITY_SQL = _kmeans_sql(
    """SELECT f.cid, CAST(count(a.rec_key) AS BIGINT) AS n_points,
       coalesce(sum(a.distance * a.distance), 0.0) AS sse, max(a.distance) AS max_distance
FROM final_centers f LEFT JOIN final_assign a USING (cid) GROUP BY f.cid"""
)

RESUME_KMEANS_AFTER_STOP_SQL = KMEANS_CONVERGE_SQL

_UPDATED_POINTS = _CELLS_CTE + """,
updated_points AS (
  SELECT rec_key, [X1, X5, X6, Y1, Y2, X2, X3, X4, X7, X8] AS features FROM merged
  WHERE X1 IS NOT NULL AND X5 IS NOT NULL AND X6 IS NOT NULL AND Y1 IS NOT NULL AND Y2 IS NOT NULL AND
        X2 IS NOT NULL AND X3 IS NOT NULL AND X4 IS NOT NULL AND X7 IS NOT NULL AND X8 IS NOT NULL
),
"""

CLUSTER_AFTER_CELL_UPDATES_SQL = _kmeans_sql(
    "SELECT cid, features, n_points, rounds, converged FROM final_run", points="updated_points", extra=_UPDATED_POINTS
)

CLASSIFY_UPDATED_POINTS_SQL = _kmeans_sql(
    """SELECT rec_key, cid, distance FROM (
  SELECT u.rec_key, c.cid, sqrt((""" + _sum_of_squares("u.features", "c.features") + """) / 10.0) AS distance,
         row_number() OVER (PARTITION BY u.rec_key ORDER BY sqrt((""" + _sum_of_squares("u.features", "c.features") + """) / 10.0), c.cid) AS rn
  FROM updated_points u, final_centers c
  WHERE u.rec_key IN (SELECT rec_key FROM cells WHERE reason IS NULL)
) WHERE rn = 1""",
    extra=_UPDATED_POINTS,
)

CLUSTER_POINT_RECORDS_SQL = _kmeans_sql(
    """SELECT cid, 'center' || CAST(cid AS VARCHAR) AS center_key, features, n_points, rounds, converged
FROM final_run""",
    extra="""seeded AS (
  SELECT CAST(row_number() OVER (ORDER BY d, rec_key) - 1 AS INTEGER) AS cid, features
  FROM (SELECT rec_key, features, md5('100:' || CAST(rec_key AS VARCHAR)) AS d FROM points ORDER BY d, rec_key LIMIT 8)
),
""",
    centers="seeded",
)
