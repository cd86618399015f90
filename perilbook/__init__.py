"""Exposure and premium reporting for a property insurer, on Apache Spark."""

from perilbook.plans.report.monthly import exposure_report
from perilbook.report_date import set_default_date
from perilbook.rules import DEFAULT_RULES, Rules
from perilbook.sources import (
    SourceError,
    Sources,
    load_sources,
    publish_sources,
    sources_from_catalog,
    sources_from_relations,
)
from perilbook.sources.workspace import scratch_scope

__all__ = [
    "DEFAULT_RULES",
    "Rules",
    "SourceError",
    "Sources",
    "exposure_report",
    "load_sources",
    "publish_sources",
    "scratch_scope",
    "set_default_date",
    "sources_from_catalog",
    "sources_from_relations",
]
