"""Streams fed in several files and restarted part-way equal the batch results."""

import os

import pyarrow.parquet as pq

from tessera.operators import kmeans as km
from tessera.operators import points as pts
from tessera.plans import clustering
from tessera.sources.tables import read_table
from tessera.streaming import points

from .conftest import data_root
from .helpers import rows


def _root():
    return data_root() + "/odd"


def _split_by_time(table_file, columns, folder, parts):
    """Write the table as ``parts`` files in ``columns`` order (the landing order)."""
    t = pq.read_table(table_file).sort_by([(c, "ascending") for c in columns])
    os.makedirs(folder, exist_ok=True)
    step = (t.num_rows + parts - 1) // parts
    names = []
    for i in range(parts):
        piece = t.slice(i * step, step)
        name = f"{folder}/part-{i:03d}.parquet"
        pq.write_table(piece, name)
        names.append(name)
    return names


def _feed(src_all, landing, upto):
    os.makedirs(landing, exist_ok=True)
    for name in src_all[:upto]:
        target = f"{landing}/{os.path.basename(name)}"
        if not os.path.exists(target):
            os.link(name, target)


def test_point_streams_restart(spark, tmp_dir):
    root = _root()
    parts = _split_by_time(f"{root}/point_records.parquet", ["rec_key"], tmp_dir + "/staged", 3)
    landing = tmp_dir + "/landing"
    _feed(parts, landing, 1)
    points.load_points(spark, landing, tmp_dir + "/pts", tmp_dir + "/ptsck")
    _feed(parts, landing, 3)
    loaded = points.load_points(spark, landing, tmp_dir + "/pts", tmp_dir + "/ptsck")
    batch = pts.load_points(pts.parse_points(read_table(spark, root, "point_records")))
    assert rows(loaded.collect()) == rows(batch.collect())

    centers = km.collect_centers(clustering.seed_centers(read_table(spark, root, "initial_centers")))
    assigned = points.assign_points(spark, landing, centers, tmp_dir + "/as", tmp_dir + "/asck")
    want = km.assign_nearest(pts.vector_view(batch).join(batch.select("rec_key", "seq"), "rec_key"), centers, keep=["seq"])
    assert rows(assigned.collect()) == rows(want.select(*assigned.columns).collect())

    cparts = _split_by_time(f"{root}/point_cells.parquet", ["rec_key"], tmp_dir + "/cstaged", 3)
    clanding = tmp_dir + "/clanding"
    _feed(cparts, clanding, 2)
    points.upsert_cells(spark, batch, clanding, tmp_dir + "/cells", tmp_dir + "/cellsck")
    _feed(cparts, clanding, 3)
    merged = points.upsert_cells(spark, batch, clanding, tmp_dir + "/cells", tmp_dir + "/cellsck")
    want_cells = pts.upsert_cells(batch, read_table(spark, root, "point_cells"))
    assert rows(merged.collect()) == rows(want_cells.collect())
