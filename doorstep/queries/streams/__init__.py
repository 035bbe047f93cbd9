"""Queries that replay full input tables through each streaming job and read its output once it catches up.

Rows arrive out of order in several batches, and the job is restarted between batches.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from doorstep.model.bayes import load_parameters
from doorstep.model.features import TRAINING_COLUMNS
from doorstep.operators.cleaning import RESULT_FIELDS
from doorstep.operators.sessions import FAIL_EVENT_COLUMNS
from doorstep.operators.volume import VERSION_ORDER, VOLUME_KEY
from doorstep.plans.ingest import initialize_store
from doorstep.plans.workspace import Workspace
from doorstep.queries.common import (
    decided,
    load_latest_volume,
    create_trained_workspace,
)
from doorstep.runtime.scratch import materialize, create_scratch_folder
from doorstep.schemas import ATTEMPT_FIELDS, PHOTO_KEY, to_ddl
from doorstep.sources.inputs import InputTables
from doorstep.sources.tables import KeyedTable
from doorstep.streaming import bursts, hubs, model, verdicts
