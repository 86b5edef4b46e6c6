"""The database that commands run against, and the tables that store their effects.

A table is read from the input until a batch has written it to the output folder. This lets several command jobs, or
the micro-batches of a stream, share one folder and build on each other's results. Besides the entity tables, the
folder contains ``changes``, ``outcomes`` (one row per processed command) and ``refused``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.commands import queue
from skyledger.commands.effects import Effects, get_net_changes, apply_changes
from skyledger.functions.entities import unique_value
from skyledger.model import BOOKING, CLIENT, DELETE, ENTITIES, FLIGHT, Entity
from skyledger.operators.frames import pin, hint_shuffle_join
from skyledger.operators.joins import broadcast_keys_if_small, prefilter_by_keys
from skyledger.sources.store import (
    REMOVED,
    Append,
    Replace,
    Store,
    Upsert,
    Version,
    Writes,
)
from skyledger.sources.tables import CAPTURE_ORIGIN, Tables, read_published_table

BatchEvaluator = Callable[[DataFrame, Mapping[Entity, DataFrame]], Effects]
SideEffect = Callable[["Database", Effects], Writes]


@dataclass(frozen=True)
class Database:
    """The source tables, overlaid with the tables ``stored`` by earlier batches."""

    source: Tables
    stored: Version

    def table(self, name: str) -> DataFrame:
        """Return the current rows of an entity table or of ``attribute_history``."""
        published = read_published_table(self.stored, name)
        return self.source[name] if published is None else published

    def tables_for(self, batch: DataFrame) -> dict[Entity, DataFrame]:
        """Return each entity's current rows, prefiltered by the flights, clients and emails the batch references.

        For a small batch, the large tables are filtered during the scan and never shuffled. Filtered tables are
        pinned because each subsequent read would otherwise broadcast the batch's keys again.
        """
        tables = {entity: self.table(entity.table) for entity in ENTITIES}
        filtered = {
            FLIGHT: prefilter_by_keys(
                tables[FLIGHT], batch.selectExpr("flight_id AS id")
            ),
            BOOKING: prefilter_by_keys(tables[BOOKING], batch.select("flight_id")),
            CLIENT: _filter_referenced_clients(tables[CLIENT], batch),
        }
        return tables | {
            entity: pin(df)
            for entity, df in filtered.items()
            if df is not tables[entity]
        }

    def execute(
        self,
        commands: DataFrame,
        evaluator: BatchEvaluator,
        side_effect: SideEffect | None = None,
    ) -> Writes:
        """Return the writes that apply a batch of queued commands, skipping any ``seq`` already processed.

        Args:
            evaluator: Computes the effects of the parsed commands on the tables.
            side_effect: Returns additional writes that must be committed in the same version.
        """
        if "outcomes" in self.stored:
            commands = pin(commands.distinct())
            min_seq = commands.agg(F.min("seq")).first()[0] or 0
            processed = self.stored.table("outcomes").where(F.col("seq") >= min_seq)
            commands = commands.join(hint_shuffle_join(processed), "seq", "left_anti")
        effects = evaluator(queue.parse(commands), self.tables_for(commands))
        outcomes = effects.outcomes()
        reasons = outcomes.where("rows_changed = 0").selectExpr(
            "seq", "outcome AS reason"
        )
        return {
            **self.record(effects.changes, effects.entities),
            "outcomes": Append(outcomes),
            "refused": Append(
                commands.distinct().join(hint_shuffle_join(reasons), "seq")
            ),
            **(side_effect(self, effects) if side_effect else {}),
        }

    def record(self, changes: DataFrame, entities: Iterable[Entity]) -> Writes:
        """Return the writes that log and apply changes. A table is written in full once and upserted after that."""
        writes: Writes = {
            "changes": Append(changes.sortWithinPartitions("seq", "step"))
        }
        for entity in entities:
            if entity.table in self.stored:
                net_changes = get_net_changes(changes, entity).select(
                    *entity.columns, (F.col("op") == DELETE).alias(REMOVED)
                )
                writes[entity.table] = Upsert(net_changes, entity.key)
            else:
                writes[entity.table] = Replace(
                    apply_changes(self.source[entity], changes, entity)
                )
        return writes


def apply_queue(
    source: Tables,
    output: str | None,
    command_types: Sequence[str] | None,
    evaluator: BatchEvaluator,
    side_effect: SideEffect | None = None,
) -> Version:
    """Apply queued commands of the given types (all if none are given), unless already applied to the output.

    Raises:
        ConflictError: If commands of these types were already applied to the output with a different side effect,
            since the new side effect would miss them.
    """
    commands = (
        source["command_queue"].where(F.col("command").isin(*command_types))
        if command_types
        else source["command_queue"]
    )
    label = f"{', '.join(command_types or ['all commands'])} of {source.fingerprint('command_queue')}"
    effect_name = side_effect.__name__ if side_effect else "none"
    terms = {
        f"the side effect of {command_type}": effect_name
        for command_type in command_types or queue.COMMANDS
    }
    store = Store(source.spark, output)
    terms[CAPTURE_ORIGIN] = store.current().terms.get(CAPTURE_ORIGIN, source.folder)
    return store.publish(
        label,
        lambda stored: Database(source, stored).execute(
            commands, evaluator, side_effect
        ),
        terms,
    )


def _filter_referenced_clients(clients: DataFrame, batch: DataFrame) -> DataFrame:
    ids = batch.selectExpr("client_id AS id")
    if "email" not in batch.columns:
        return prefilter_by_keys(clients, ids)
    email = unique_value("email").alias("email")
    emails = broadcast_keys_if_small(batch.select(email), clients)
    if emails is None:
        return clients
    email_owner_ids = (
        clients.select("id", email).join(emails, "email", "left_semi").select("id")
    )
    return prefilter_by_keys(clients, ids.union(email_owner_ids))
