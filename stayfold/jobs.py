"""Registry of all jobs, keyed by name.

A job takes a SparkSession and a data directory and returns a DataFrame. Jobs that persist tables
also accept an output directory, and do a dry run in scratch space if it is omitted. Any public
function with this signature in the modules below is registered as a job.
"""

import inspect
from types import ModuleType

from pyspark.sql import DataFrame

from stayfold.explain import attribution, underpricing
from stayfold.features import drift, engineering, market, preprocessing, split, store
from stayfold.forecasts import churn, elasticity
from stayfold.insights import experiments, overview, policies, root_cause
from stayfold.metrics import declared, requests, sketches, views
from stayfold.models import gate, holdout, quotes, scoring, shadow, training
from stayfold.plans import incremental, landing, refresh, release, rescoring, trials
from stayfold.quality import audits, checks, gatekeeper, scorecard
from stayfold.streaming import aggregates, entities, ingest
from stayfold.warehouse import extracts, history

_MODULES = (
    *(landing, refresh, incremental, history, extracts),
    *(gatekeeper, scorecard, checks, audits),
    *(requests, declared, views, sketches),
    *(overview, root_cause, experiments, policies),
    *(store, market, split, engineering, preprocessing, drift),
    *(release, trials, training, scoring, rescoring, quotes, shadow, holdout, gate),
    *(attribution, underpricing, elasticity, churn),
    *(ingest, entities, aggregates),
)


def _is_job(name: str, value: object, module: ModuleType) -> bool:
    if (
        name.startswith("_")
        or not inspect.isfunction(value)
        or value.__module__ != module.__name__
    ):
        return False
    signature = inspect.signature(value)
    required_params = [
        param.name
        for param in signature.parameters.values()
        if param.default is param.empty
    ]
    return (
        required_params == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )


JOBS = {
    name: value
    for module in _MODULES
    for name, value in vars(module).items()
    if _is_job(name, value, module)
}
