"""DataFrame-in, DataFrame-out operators over the catalog system's tables.

* ``publish``  routing, the store gate, additions, removals, apply, re-index scope
* ``revert``   undoing publishes from the journal
* ``index``    package indexes, their summaries and incremental refresh
* ``builds``   spec checks, outcomes, delivered packages, manifests, logs
* ``audits``   catalog, store, journal and build audits
* ``deps``     dependency graphs and requirement audits
* ``sketches`` approximate aggregates for dashboards
* ``model``    build failure prediction
"""
