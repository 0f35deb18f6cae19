"""The five purchase workflows as jobs: compute, write to their sinks unless empty, log.

Each workflow's result is materialised once into the run's staging folder with
its row count observed during that write; an empty result writes nothing and
logs ``Skipped``; a non-empty one is copied to every sink and logs ``Complete``.
A workflow that raises logs ``Failed`` and the next one still runs.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shoplake import schemas
from shoplake.plans import purchases as P
from shoplake.session import run_folder
from shoplake.sinks.files import Sink, publish, write_once_count
from shoplake.sinks.logs import append_job_log, log_frame
from shoplake.sources.tables import read_table

Inputs = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Workflow:
    name: str
    inputs: tuple[str, ...]
    transform: Callable[[Inputs, Mapping[str, str]], DataFrame]
    sinks: Callable[[str, str], Sequence[Sink]]  # (output root, workflow name) -> sinks


def _path(root: str, name: str) -> list[Sink]:
    return [Sink("path", f"{root}/{name}")]


def _partitioned_and_table(root: str, name: str) -> list[Sink]:
    return [
        Sink("partitioned_path", f"{root}/{name}", partition_by=("location",)),
        Sink("table", name, location=f"{root}/tables/{name}"),
    ]


def _params(params: Mapping[str, str]) -> tuple[str, str]:
    return params.get("item_a", P.PRODUCT_A), params.get("item_b", P.PRODUCT_B)


WORKFLOWS: dict[str, Workflow] = {
    "phone_then_buds_buyers": Workflow(
        "phone_then_buds_buyers", ("purchases", "shoppers"),
        lambda i, p: P.next_item_after(i["purchases"], i["shoppers"], *_params(p)), _path),
    "only_phone_and_buds_buyers": Workflow(
        "only_phone_and_buds_buyers", ("purchases", "shoppers"),
        lambda i, p: P.only_items(i["purchases"], i["shoppers"], *_params(p)), _partitioned_and_table),
    "products_after_first_purchase": Workflow(
        "products_after_first_purchase", ("purchases", "shoppers"),
        lambda i, p: P.items_after_first(i["purchases"], i["shoppers"]), _path),
    "top3_revenue_per_category": Workflow(
        "top3_revenue_per_category", ("purchases", "products"),
        lambda i, p: P.top3_revenue(i["purchases"], i["products"]), _path),
    "avg_gap_phone_to_buds": Workflow(
        "avg_gap_phone_to_buds", ("purchases", "shoppers"),
        lambda i, p: P.avg_gap_between(i["purchases"], i["shoppers"], *_params(p)), _partitioned_and_table),
}

RUN_ORDER = (
    "phone_then_buds_buyers",
    "only_phone_and_buds_buyers",
    "products_after_first_purchase",
    "top3_revenue_per_category",
    "avg_gap_phone_to_buds",
)


@dataclass(frozen=True)
class Outcome:
    name: str
    started: dt.datetime
    status: str
    record_count: int
    remarks: str | None
    output: str | None


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def run_workflow(spark: SparkSession, name: str, inputs: Inputs, out_root: str,
                 params: Mapping[str, str] | None = None) -> Outcome:
    """Run one workflow; never raises for a failing transform or write (status Failed)."""
    wf = WORKFLOWS[name]
    started = _now()
    try:
        result = wf.transform(inputs, params or {})
        staging = f"{out_root}/_staging/{name}"
        n = write_once_count(result, staging)
        if n == 0:
            return Outcome(name, started, "Skipped", 0, "result is empty; nothing written", None)
        sinks = wf.sinks(out_root, name)
        publish(spark, staging, sinks)
        return Outcome(name, started, "Complete", n, f"written to {', '.join(s.target for s in sinks)}",
                       sinks[0].target)
    except Exception as exc:  # one failing workflow must not stop the others
        return Outcome(name, started, "Failed", 0, f"{type(exc).__name__}: {exc}", None)


def load_purchase_inputs(spark: SparkSession, base_dir: str, names: Sequence[str]) -> dict[str, DataFrame]:
    wanted = sorted({i for n in names for i in WORKFLOWS[n].inputs})
    return {i: read_table(spark, base_dir, i) for i in wanted}


def run_purchase_workflows(spark: SparkSession, base_dir: str, names: Sequence[str] = RUN_ORDER,
                           out_root: str | None = None, params: Mapping[str, str] | None = None,
                           log_path: str | None = None) -> tuple[DataFrame, list[Outcome]]:
    """Run workflows by name in order; unknown names raise before anything runs.

    Returns the job log rows of this run (also appended at ``log_path``) and the outcomes.
    """
    unknown = [n for n in names if n not in WORKFLOWS]
    if unknown:
        raise ValueError(f"unknown workflow(s): {unknown}; known: {sorted(WORKFLOWS)}")
    out_root = out_root or run_folder(spark, "purchase-run")
    log_path = log_path or f"{out_root}/job_log"
    inputs = load_purchase_inputs(spark, base_dir, names)
    outcomes = [run_workflow(spark, n, inputs, out_root, params) for n in names]
    rows = [(o.name, o.started, o.status, o.record_count, o.remarks) for o in outcomes]
    append_job_log(spark, log_path, rows)
    return log_frame(spark, rows, schemas.JOB_LOG), outcomes


def workflow_result(spark: SparkSession, base_dir: str, name: str, out_root: str | None = None) -> DataFrame:
    """Run one workflow as a job and return what it wrote (no rows, same columns, when skipped)."""
    out_root = out_root or run_folder(spark, f"workflow-{name}")
    _, outcomes = run_purchase_workflows(spark, base_dir, [name], out_root)
    outcome = outcomes[0]
    if outcome.status == "Failed":
        raise RuntimeError(f"workflow {name} failed: {outcome.remarks}")
    columns = spark.read.parquet(f"{out_root}/_staging/{name}").columns
    if outcome.status == "Skipped":
        return spark.read.parquet(f"{out_root}/_staging/{name}")
    return spark.read.parquet(outcome.output).select(*columns)


def phone_then_buds_buyers_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return workflow_result(spark, base_dir, "phone_then_buds_buyers")


def only_phone_and_buds_buyers_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return workflow_result(spark, base_dir, "only_phone_and_buds_buyers")


def products_after_first_purchase_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return workflow_result(spark, base_dir, "products_after_first_purchase")


def top3_revenue_per_category_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return workflow_result(spark, base_dir, "top3_revenue_per_category")


def avg_gap_phone_to_buds_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return workflow_result(spark, base_dir, "avg_gap_phone_to_buds")


def purchase_analysis_run_query(spark: SparkSession, base_dir: str) -> DataFrame:
    log, _ = run_purchase_workflows(spark, base_dir)
    return log


def empty_result_skip_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sequence workflow with a pair of names that never occurs in order: logs Skipped."""
    log, _ = run_purchase_workflows(
        spark, base_dir, ["phone_then_buds_buyers"],
        params={"item_a": "Gift Card", "item_b": "Lumo Phone (refurb)"},
    )
    return log
