"""Publishes a changed star to the reports.

The weekly re-pulls are merged into the built star and purged crime types are
removed. The changed star and its reporting model are written beside the
published ones, checked, and then become current together in one commit. A run
that fails before it leaves the previous version complete and current.

Reports read the published star within ``jobs.reading(root)``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter import rules
from blotter.operators import measures as M
from blotter.plans import jobs
from blotter.plans import model as model_plan
from blotter.plans import refresh as R
from blotter.plans import reports
from blotter.sources import store
from blotter.sources.extracts import read_inputs, read_refresh, table_path

#: Manifest entry that names the changes behind the published version.
CHANGES = "_changes"


def publish(spark: SparkSession, data_dir: str, root: str, purged: Sequence[int] = ()) -> str:
    """Merges ``report_refresh`` into the star of ``data_dir``, removes the
    reports of the ``purged`` crime codes, and makes the result current under
    ``root``. Publishing the same changes again keeps the version as it is.
    Returns the published version."""
    archive, current, districts = read_inputs(spark, data_dir)
    refresh = read_refresh(spark, table_path(data_dir, "report_refresh"))
    built = store.snapshot(spark, jobs.ensure_star(spark, data_dir))
    changes = [built["fact"]["version"], store.fingerprint(spark, [refresh]), *map(str, sorted(set(purged)))]
    tag = hashlib.sha1(" ".join(changes).encode()).hexdigest()
    published = store.snapshot(spark, root)
    if [part for part, _ in published.get(CHANGES, {}).get("entries", [])] == [tag]:
        return published[CHANGES]["version"]

    version = store.new_version()
    tables = {t: built[t]["entries"] for t in (jobs.STAGING, "fact")}
    resolved = R.resolve(R.latest_pulls(refresh))
    labels = R.label_rows(archive, current, refresh)
    entries = R.merge_entries(spark, root, version, tables, tables[jobs.STAGING], resolved, labels, districts, purged)
    jobs.validate_written(spark, entries)
    entries |= jobs.model_entries(jobs.star_of(spark, entries), root, version)
    store.commit(spark, root, version, entries | {CHANGES: [(tag, root)]})
    return version


def published_root(spark: SparkSession, data_dir: str) -> str:
    """Where :func:`publish_changes` publishes the star of ``data_dir``."""
    return store.default_root(spark, data_dir, "published")


def publish_changes(spark: SparkSession, data_dir: str, purged: Sequence[int] = (946,)) -> DataFrame:
    """Publishes the merged and purged star; crimes and arrests per area and
    year before and after."""
    root = published_root(spark, data_dir)
    publish(spark, data_dir, root, purged)
    sides = []
    for side, at in (("before", jobs.ensure_star(spark, data_dir)), ("after", root)):
        model = model_plan.build_model(jobs.read_star(spark, at, rules.MODEL_START.year))
        figures = M.evaluate(reports.model_rows(model, "area", "status"), ["area", "year"], ["crimes", "arrests"])
        sides.append(figures.select("area", "year", *[F.col(c).alias(f"{c}_{side}") for c in ("crimes", "arrests")]))
    # Stacked and added up, as a join would lose the years without an area.
    both = sides[0].unionByName(sides[1], allowMissingColumns=True)
    columns = ("crimes_before", "crimes_after", "arrests_before", "arrests_after")
    return both.groupBy("area", "year").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in columns])
