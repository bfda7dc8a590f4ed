"""Defaults shared by the jobs.

Run stamps are arguments of every job; these are the values the scheduled jobs use
when none is given.
"""

from __future__ import annotations

import datetime as dt

UTC = dt.timezone.utc

# Stamp of a scheduled run: history stamps, gold refresh time, audit load time.
RUN_TS = dt.datetime(2025, 7, 1, tzinfo=UTC)
RUN_DATE = RUN_TS.date()

# Provider ids in the provider extract carry a per-hospital prefix; facts get it
# added.  Hospital A's rows take H1-, every other source H2-.
PROVIDER_PREFIXES = {"hos-a": "H1-"}
PROVIDER_DEFAULT_PREFIX = "H2-"

# Claim drops name their hospital in the file path; rows are tagged by the first
# rule whose text the path contains (case-sensitive), else NULL.
CLAIM_PATH_TAGS = (("hospital1", "hosa"), ("hospital2", "hosb"))

# Claim tags pair with the medical-record source tags.
CLAIM_TAG_SOURCES = {"hosa": "hos-a", "hosb": "hos-b"}

# Which column stamps a patient's last change, per hospital layout.
PATIENT_MODIFIED_COLUMN = {"hos-a": "ModifiedDate", "hos-b": "Updated_Date"}
