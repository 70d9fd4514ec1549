"""tidewater: keep warehouse tables current with Spark.

The library rebuilds four pieces of warehouse maintenance as Spark jobs:

* an incremental clickstream mart decoded from raw JSON hits, with late-visit repair
  (:mod:`tidewater.plans.clickstream`, :mod:`tidewater.plans.incremental`,
  :mod:`tidewater.streaming.hits_mart`);
* a field change log turned into validity intervals and merged into a stored interval
  table by hash comparison with soft delete (:mod:`tidewater.plans.history`,
  :mod:`tidewater.operators.merge`);
* master/replica reconciliation of code-object catalogs into an action plan and an
  audit log (:mod:`tidewater.plans.reconcile`);
* taxpayer-number cleaning with check digits (:mod:`tidewater.plans.quality`).

Every function takes and returns DataFrames; table paths and constants are arguments.
"""

__version__ = "0.1.0"
