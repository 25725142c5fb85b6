"""Fleet reports, built from the status table rather than the full reading history."""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.functions.times import timestamp_literal
from wattledger.jobs.status import current_status
from wattledger.jobs.storing import append_if_absent
from wattledger.operators.fleet import build_fleet_state, diff_low_units
from wattledger.operators.partitions import with_partition_date
from wattledger.operators.report import build_change_notifications, render_report
from wattledger.sources.scratch import materialize
from wattledger.sources.store import Store

DEFAULT_CHANNEL = "fleet"


@dataclass(frozen=True)
class ReportSubscription:
    """Content and delivery settings for a report's audience.

    Attributes:
        spotlight: The name of the unit whose output is reported on a separate line.
        channel: The outbox channel to publish to.
        changes_only: Send only the units that dropped to low output or recovered, not the full report.
    """

    spotlight: str
    channel: str = DEFAULT_CHANNEL
    changes_only: bool = False


def write_outbox(store: Store, report: DataFrame, channel: str) -> None:
    """Queue a report for delivery, unless the same timestamp, channel and message are already queued."""
    outbox_row = report.select("report_ts", F.lit(channel).alias("channel"), "message")
    append_if_absent(store.outbox, outbox_row, "report_ts")


def publish_status(
    store: Store,
    status: DataFrame,
    units: DataFrame,
    audience: ReportSubscription,
    as_of: datetime,
) -> DataFrame:
    """Build a report from per-unit status, queue it in the outbox, and return its metrics and message."""
    state = build_fleet_state(status, units, store.rules)
    report = materialize(render_report(state, audience.spotlight, as_of, store.rules))
    write_outbox(store, report, audience.channel)
    return report


def publish_report(
    store: Store, audience: ReportSubscription, as_of: datetime
) -> DataFrame:
    """Publish the current report, or only the changes if so subscribed, and return the full report."""
    status = current_status(store)
    units = store.units.read()
    if not audience.changes_only:
        return publish_status(store, status, units, audience, as_of)
    publish_changes(store, as_of, audience.channel)
    state = build_fleet_state(status, units, store.rules)
    return render_report(state, audience.spotlight, as_of, store.rules)


def _save_low_state(store: Store, previous: DataFrame, changes: DataFrame) -> None:
    entered = changes.filter(F.col("change") == "entered").select("name")
    store.low_set.save(previous.join(changes, "name", "left_anti").union(entered))


def _get_change_tag(store: Store) -> str:
    """Return the tag for changes relative to the currently saved version of the low-output set."""
    return f"since-{store.low_set.version()}"


def finish_change_report(store: Store) -> None:
    """Apply the latest published changes to the saved low-output set, unless already applied."""
    if store.change_outbox.has_tagged(tag := _get_change_tag(store)):
        _save_low_state(
            store, store.low_set.read(), store.change_outbox.read_tagged(tag)
        )


def publish_changes(
    store: Store, as_of: datetime, channel: str = DEFAULT_CHANNEL
) -> DataFrame:
    """Queue a message for each unit that entered or left the saved low-output set, then update the set.

    Nothing is written if there are no changes. The new set is derived from the published changes,
    and if a run is interrupted before saving it, the next run saves it first, so each change is
    published exactly once. All channels of a store share one saved set. Returns the notifications
    published at ``as_of``.
    """
    finish_change_report(store)
    previous = store.low_set.read()
    run_date = as_of.astimezone(UTC).date()
    notifications = build_change_notifications(
        previous, current_status(store), store.units.read(), store.rules
    )
    delivery_columns = {"run_ts": timestamp_literal(as_of), "channel": F.lit(channel)}
    outbox_rows = materialize(notifications.withColumns(delivery_columns))
    if not outbox_rows.isEmpty():
        store.change_outbox.append(
            with_partition_date(outbox_rows, "run_ts"),
            _get_change_tag(store),
            [run_date],
        )
        finish_change_report(store)
    return store.change_outbox.read([run_date]).filter(
        F.col("run_ts") == timestamp_literal(as_of)
    )


def publish_low_changes(
    store: Store, low_units: DataFrame, initial_state: DataFrame | None = None
) -> DataFrame:
    """Record and return the unit names that entered or left the low-output set since the last run.

    ``initial_state`` is used as the previous set on the first run. The new state is derived from the
    changes and saved after them, so an interruption in between neither loses nor duplicates a change.
    """
    use_initial_state = initial_state is not None and not store.low_set.version()
    previous = initial_state if use_initial_state else store.low_set.read()
    changes = diff_low_units(previous, low_units)
    recorded = store.low_changes.append(changes, _get_change_tag(store))
    _save_low_state(store, previous, recorded)
    return recorded
