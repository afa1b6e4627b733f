"""Registry of all plans, keyed by name."""

import inspect

from shelflife.plans import (
    activity,
    audits,
    columns,
    costs,
    dependencies,
    estimates,
    history,
    inputs,
    tables,
)

_PLAN_MODULES = (
    audits,
    inputs,
    history,
    columns,
    costs,
    tables,
    activity,
    dependencies,
    estimates,
)


def _is_plan(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    return list(inspect.signature(member).parameters)[:2] == ["spark", "folder"]


PLANS = {
    name: plan
    for module in _PLAN_MODULES
    for name, plan in inspect.getmembers(module, _is_plan)
}
