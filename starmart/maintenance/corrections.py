"""Row-level updates and deletes on a stored table. Each is one commit and rewrites only affected partitions."""

from collections.abc import Mapping

from starmart.operators.mutations import Selection, updated, without
from starmart.sources.store import Table


def update_rows(
    table: Table, selection: Selection, assignments: Mapping[str, object]
) -> None:
    table.rewrite(lambda df: updated(df, selection, assignments), affected=selection.of)


def delete_rows(table: Table, selection: Selection) -> None:
    table.rewrite(lambda df: without(df, selection), affected=selection.of)
