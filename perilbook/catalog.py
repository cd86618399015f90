"""Job registry. A job is a public function whose first parameters are ``spark, book``.

Jobs that read only the catalog take ``policy_database`` instead of ``book``.
"""

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import walk_packages

from pyspark.sql import DataFrame

from perilbook import models, plans, streaming

Job = Callable[..., DataFrame]

_JOB_SIGNATURE_PREFIXES = (["spark", "book"], ["spark", "policy_database"])


def _is_job(member: object) -> bool:
    is_public = inspect.isfunction(member) and not member.__name__.startswith("_")
    return (
        is_public
        and [*inspect.signature(member).parameters][:2] in _JOB_SIGNATURE_PREFIXES
    )


def _discover_jobs() -> dict[str, Job]:
    jobs = {}
    for package in (plans, streaming, models):
        for module in walk_packages(package.__path__, f"{package.__name__}."):
            for name, job in inspect.getmembers(import_module(module.name), _is_job):
                if (
                    job.__module__ == module.name
                    and jobs.setdefault(name, job) is not job
                ):
                    raise RuntimeError(f"two jobs are named {name}")
    return jobs


JOBS = _discover_jobs()
