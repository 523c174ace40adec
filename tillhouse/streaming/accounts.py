"""Streaming identity resolution that matches new accounts to known customers."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.identity.arrivals import AccountIndex
from tillhouse.identity.profiles import standardise
from tillhouse.sources.tables import Source
from tillhouse.storage import merge
from tillhouse.storage.scratch import materialize
from tillhouse.storage.warehouse import IDENTITY, Warehouse, add_audit_columns
from tillhouse.streaming import blocks

DECISIONS_TABLE = "arrival_decisions"


def start_account_matching_stream(
    warehouse: Warehouse,
    known: DataFrame,
    arriving: DataFrame,
    source: Source,
    interval: str | None = None,
) -> StreamingQuery:
    """Match new accounts against ``known`` accounts only, so arrival order does not matter."""
    account_index = AccountIndex(
        materialize(standardise(known, source.read("customer_addresses")))
    )
    process_batch = partial(decide, warehouse, account_index, source)
    return blocks.start(warehouse, DECISIONS_TABLE, arriving, process_batch, interval)


def decide(
    warehouse: Warehouse,
    base: AccountIndex,
    source: Source,
    block: DataFrame,
    number: int,
) -> None:
    """Insert a match decision for each account in the micro-batch that does not have one yet."""
    run_id = blocks.run_id(number)
    with warehouse.log.run(IDENTITY, DECISIONS_TABLE, run_id) as run:
        table = warehouse.table(IDENTITY, DECISIONS_TABLE)
        accounts = block.dropDuplicates(["customer_id"])
        addresses = source.read_matching(
            "customer_addresses", accounts.select("customer_id")
        )
        new_profiles = materialize(standardise(accounts, addresses))
        staged = table.stage(add_audit_columns(base.best_matches(new_profiles), run_id))
        run.rows_extracted = staged.rows
        run.rows_written = merge.insert_missing(table, staged, ["customer_id"])
        run.table_rows = table.version().rows
