"""Readers for the policy and finance extracts, and writers for job outputs."""

from perilbook.sources.book import (
    Book,
    Sources,
    load_sources,
    shared_view,
    sources_from_relations,
)
from perilbook.sources.databases import publish_sources, sources_from_catalog
from perilbook.sources.schemas import RELATIONS, TABLES, SourceError

__all__ = [
    "RELATIONS",
    "TABLES",
    "Book",
    "SourceError",
    "Sources",
    "load_sources",
    "publish_sources",
    "shared_view",
    "sources_from_catalog",
    "sources_from_relations",
]
