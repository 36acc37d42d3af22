"""Job registry: the public functions of each package's `jobs` module, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from vaultmere.plans.analytics import jobs as analytics
from vaultmere.plans.audit import jobs as audit
from vaultmere.plans.fraud import jobs as fraud
from vaultmere.plans.governance import jobs as governance
from vaultmere.plans.incremental import jobs as incremental
from vaultmere.plans.lineage import jobs as lineage
from vaultmere.plans.medallion import jobs as medallion
from vaultmere.plans.models import jobs as models
from vaultmere.plans.privacy import jobs as privacy
from vaultmere.plans.quality import jobs as quality
from vaultmere.streaming import jobs as streaming

_MODULES = (
    medallion,
    quality,
    incremental,
    governance,
    privacy,
    audit,
    lineage,
    fraud,
    analytics,
    models,
    streaming,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
