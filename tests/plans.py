"""Helpers for inspecting a DataFrame's executed physical plan after it has been collected."""

from collections.abc import Iterator
from dataclasses import dataclass, field

from pyspark.sql import DataFrame


@dataclass(eq=False)
class Step:
    """A physical plan node and its downstream ``consumers``, ordered from parent to root."""

    name: str
    node: object = field(repr=False)
    consumers: tuple["Step", ...] = field(repr=False)

    @property
    def text(self) -> str:
        """The full metadata of a Parquet scan, or an empty string for any other node."""
        if not self.name.startswith("Scan parquet"):
            return ""
        return self.node.metadata().mkString("\n").replace(" -> ", ": ")

    def metric(self, name: str) -> int:
        return self.node.metrics().apply(name).value()


def get_executed_steps(df: DataFrame) -> list[Step]:
    return list(_walk_plan(df._jdf.queryExecution().executedPlan(), ()))


def _walk_plan(node, consumers: tuple[Step, ...]) -> Iterator[Step]:
    step = Step(node.nodeName().strip(), node, consumers)
    yield step
    if step.name == "AdaptiveSparkPlan":
        children = [node.executedPlan()]
    elif step.name.endswith("QueryStage"):
        children = [node.plan()]
    else:
        children = [node.children().apply(i) for i in range(node.children().size())]
    for child in children:
        yield from _walk_plan(child, (step, *consumers))
