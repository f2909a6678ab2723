"""Row frame helpers for ordered windows."""

from pyspark.sql import Window, WindowSpec


def cumulative_window(window: WindowSpec) -> WindowSpec:
    """Return a frame covering all preceding rows and the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def before(window: WindowSpec) -> WindowSpec:
    """Return a frame covering all preceding rows, excluding the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)
