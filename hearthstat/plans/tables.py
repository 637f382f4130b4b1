"""Declaring tables as properties that are built once, when they are first needed."""

from __future__ import annotations

import logging
import threading
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from hearthstat.runtime import materialize_result, run_concurrently, working_tables
from hearthstat.sources.store import Store

TableBuilder = Callable[["Tables"], DataFrame]

log = logging.getLogger(__name__)
# Jobs of one application may share an output folder; whichever needs a table first builds it.
_folder_locks: dict[str, threading.Lock] = {}


class Tables:
    """Base of classes whose properties are tables declared with `view`, `shared` or `stored`."""

    def __init__(self, store: Store):
        self.store = store
        self.spark = store.spark
        self._tables: dict[str, DataFrame] = {}
        self._locks: dict[str, threading.Lock] = {}

    def build(self, *names: str) -> list[DataFrame]:
        """Build several tables side by side. What they have in common is still built only once."""
        return run_concurrently(
            self.spark, *(partial(getattr, self, name) for name in names)
        )

    def _table(self, name: str, recipe: TableBuilder) -> DataFrame:
        with self._locks.setdefault(name, threading.Lock()):
            if name not in self._tables:
                # Others will read it too, so it must outlast the stage that asked for it first.
                with working_tables(keep=True):
                    self._tables[name] = recipe(self)
            return self._tables[name]


def _table_property(recipe: TableBuilder, keep: TableBuilder) -> property:
    return property(
        lambda tables: tables._table(recipe.__name__, keep), doc=recipe.__doc__
    )


def view(recipe: TableBuilder) -> property:
    """A table that is cheap enough to be computed by whoever reads it."""
    return _table_property(recipe, recipe)


def shared(recipe: TableBuilder) -> property:
    """A working table that is read several times, and therefore materialized."""
    return _table_property(recipe, partial(materialize_result, recipe))


def stored(*partition_by: str) -> Callable[[TableBuilder], property]:
    """A result in the output folder. If a finished one is there, nothing upstream of it runs."""

    def declare(recipe: TableBuilder) -> property:
        def read_or_write(tables: Tables) -> DataFrame:
            name = recipe.__name__
            with _folder_locks.setdefault(tables.store.path(name), threading.Lock()):
                if tables.store.has(name):
                    log.info("keeping %s", name)
                    return tables.store.read(name)
                with working_tables():
                    table = tables.store.write(name, recipe(tables), partition_by)
            log.info("stored %s", name)
            return table

        return _table_property(recipe, read_or_write)

    return declare
