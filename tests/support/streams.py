"""Inspect a streaming job's state store and track which table parts it reads."""

import json
from pathlib import Path

from skyledger.sources.store import Version


def read_operator_state(spark, output_dir, operator_name):
    """Read the state of the job's only operator with the given name, such as ``stateStoreSave`` for an aggregation."""
    checkpoint = str(Path(output_dir, "_stream"))
    operators = spark.read.format("state-metadata").load(checkpoint).collect()
    (operator_id,) = {
        row.operatorId for row in operators if row.operatorName == operator_name
    }
    return (
        spark.read.format("statestore")
        .option("operatorId", operator_id)
        .load(checkpoint)
    )


def read_keyed_state(spark, output_dir):
    """Return the deserialized key fields and value of each row in a job's keyed state."""
    rows = (
        read_operator_state(spark, output_dir, "applyInPandasWithState")
        .select("key.address", "value.groupState.held")
        .collect()
    )
    return [
        (*json.loads(key_json).values(), json.loads(state_json))
        for key_json, state_json in rows
    ]


def track_table_reads(monkeypatch):
    """Patch ``Version._read`` and return a list that records every table part subsequently read."""
    parts_read, original_read = [], Version._read

    def tracked_read(version, table, parts):
        parts_read.extend(parts)
        return original_read(version, table, parts)

    monkeypatch.setattr(Version, "_read", tracked_read)
    return parts_read


def get_table_names(parts):
    return {part.split("/")[0] for part in parts}
