"""Job lookup by name across the plan and streaming modules, for tests."""

from dispensary.plans import (alert_jobs, health, maintenance_jobs, partner_reports,
                              quality_jobs, revenue_reports, search_jobs, stock_reports)

MODULES = [revenue_reports, stock_reports, partner_reports, alert_jobs, search_jobs,
           maintenance_jobs, quality_jobs, health]


def job(name):
    for m in MODULES:
        f = getattr(m, name, None)
        if callable(f):
            return f
    raise KeyError(name)
