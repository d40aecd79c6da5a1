"""Run parameters of the warehouse jobs.

Filter values (period, branch, status, operation ids, divisions) are
deployment data, not code: every job takes them as arguments. ``DEFAULTS``
holds the values of the warehouse this library is configured for.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace


@dataclass(frozen=True)
class ReportParams:
    """Parameters of the defective-stock report.

    ``period`` selects current balances (the register's sentinel period);
    ``branch_id`` and ``status_id`` select the branch and the defective
    status; ``intake_operation`` marks intake documents; ``op_operation``
    and ``sog_operation`` are the two kinds of defect document reported
    side by side. ``as_of`` is the run's clock (wall clock of the reporting
    zone); ``None`` means "now", resolved once per run.
    """

    period: str
    branch_id: str | None
    status_id: str
    intake_operation: str
    op_operation: str
    sog_operation: str
    as_of: dt.datetime | str | None = None

    def with_(self, **kw) -> "ReportParams":
        return replace(self, **kw)


# Values the warehouse's jobs filter on: current-balance period, branch,
# defective status, intake operation, and the op / sog defect operations.
DEFAULT_REPORT = ReportParams(
    period="3999-11-01 00:00:00",
    branch_id="5e0c7a14-2b9d-4f61-8a3e-91c4d7b2e610",
    status_id="c81f2e9a-64b7-4d05-b1a9-3e7f50c2d948",
    intake_operation="2d6b8e1f-4c3a-4e97-a2b5-7f0c9d1e6a35",
    op_operation="8c4f1b7e-3d2a-4e65-b9c8-0a7d6e5f1b79",
    sog_operation="8c4f1b7f-3d2a-4e65-b9c8-0a7d6e5f1b79",
    as_of="2025-01-15 12:00:00",
)

# Divisions (hierarchy level 2) that the branch dimension covers.
DEFAULT_DIVISIONS = (4101, 4102, 4103, 4105, 4106, 4108, 4109, 4110, 4111)

# Lookup service defaults: keys per request and pause between requests (seconds).
LOOKUP_BATCH_SIZE = 100
LOOKUP_INTERVAL_S = 6.0

# Tasks that share the lookup calls. Pacing is global, so lanes do not raise
# the call rate; they spread the request bodies over several tasks and limit
# what a lost task repeats. Keep it at or below the number of tasks that can
# run at once: a lane that waits for a free executor leaves its slots unused.
LOOKUP_LANES = 4

# Rows per insert statement or output file when publishing the supplier fact.
LOAD_CHUNK_ROWS = 100_000
