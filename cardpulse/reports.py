"""Ready-to-run reports over a folder of Parquet extracts.

Each function takes a ``SparkSession`` and the folder that holds the source
tables (``<folder>/<table>.parquet``) and returns a lazy DataFrame, using the
platform's default rules (:data:`cardpulse.config.DEFAULT_CONFIG`) and the
dashboard's default range: the 90 days up to ``as_of``, partner and direct
channels. Call the functions in :mod:`cardpulse.plans` directly to choose
other parameters or another source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardpulse.config import DEFAULT_CONFIG, ReportConfig, resolve_range
from cardpulse.plans import (
    alerts,
    archive,
    datasets,
    erasure,
    estimates,
    forecast,
    groups,
    incremental,
    jobs,
    lapse,
    members,
    quality,
)
from cardpulse.plans import transaction_reports as tx
from cardpulse.plans import user_reports as ur
from cardpulse.session import shared_dir
from cardpulse.sources import extracts
from cardpulse.sources.snapshots import SnapshotStore
from cardpulse.sources.tables import ParquetSource
from cardpulse.streaming import exports as exports_stream
from cardpulse.streaming import signups as signups_stream

def _source(spark: SparkSession, folder: str) -> ParquetSource:
    """The folder's tables as they are now: each report lists the files and checks the schemas anew."""
    return ParquetSource(spark, folder)


_CONFIG = [DEFAULT_CONFIG]


def use_config(config: ReportConfig) -> None:
    """Run the reports of this module with ``config`` (for example another ``as_of``)."""
    _CONFIG[0] = config


def _config() -> ReportConfig:
    return _CONFIG[0]


def _store(spark: SparkSession) -> SnapshotStore:
    """Snapshots and extracts live under the cluster's shared folder."""
    return SnapshotStore(spark, shared_dir(spark, "snapshots"))


def _activity(spark: SparkSession, folder: str) -> DataFrame:
    """Clean transactions for reports on who was active when, which copies cannot change."""
    return datasets.clean_activity(_source(spark, folder), _config())


def _open_range(config: ReportConfig):
    """No bounds and no channel filter: the fallback dates, all channels."""
    return resolve_range(config, start=None, end=None, channels=())


# Prepared datasets


def user_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Daily distinct sign-up identities per channel and consent state, users who joined before as_of."""
    return datasets.user_summary(_source(spark, folder), _config())


def payment_card_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Daily distinct active, unexpired card fingerprints per issuer and holder channel."""
    return datasets.payment_card_summary(_source(spark, folder), _config())


def loyalty_card_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Daily distinct loyalty cards of the reported merchants per link state, active flag and channel."""
    return datasets.loyalty_card_summary(_source(spark, folder), _config())


def clean_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Exported, positive, non-AUTH, de-duplicated transactions of the reported merchants, without testers."""
    return datasets.clean_transactions(_source(spark, folder), _config())


def active_linked_card_slice(spark: SparkSession, folder: str) -> DataFrame:
    """The loyalty summary rows with an active link on an active card, by merchant."""
    return datasets.active_linked_card_slice(loyalty_card_summary(spark, folder))


def payment_card_holders(spark: SparkSession, folder: str) -> DataFrame:
    """Each qualifying payment card with each non-tester holder and channel."""
    return datasets.payment_card_holders(_source(spark, folder), _config())


def loyalty_card_holders(spark: SparkSession, folder: str) -> DataFrame:
    """Each loyalty card of the reported merchants with each non-tester holder and channel."""
    return datasets.loyalty_card_holders(_source(spark, folder), _config())


# User page


def consented_users_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Headline: all-time consented users per channel."""
    return ur.consented_users_by_channel(user_summary(spark, folder))


def users_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Sign-ups per channel and day in the default range and channels."""
    return ur.users_by_day(user_summary(spark, folder), resolve_range(_config()))


def consent_rate_by_channel_day(spark: SparkSession, folder: str) -> DataFrame:
    """Share of counted sign-up identities that are consented, per channel and day."""
    return ur.consent_rate_by_channel_day(user_summary(spark, folder))


def payment_card_share(spark: SparkSession, folder: str) -> DataFrame:
    """Issuer mix of active, unexpired payment cards with shares, default range and channels."""
    return ur.payment_card_share(payment_card_summary(spark, folder), resolve_range(_config()))


def payment_cards_by_issuer_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Active, unexpired payment cards per creation day and issuer, default range and channels."""
    return ur.payment_cards_by_issuer_by_day(payment_card_summary(spark, folder), resolve_range(_config()))


def active_linked_cards_by_merchant(spark: SparkSession, folder: str) -> DataFrame:
    """Headline: all-time active loyalty cards with an active link, per merchant."""
    return ur.active_linked_cards_by_merchant(loyalty_card_summary(spark, folder))


def loyalty_cards_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Loyalty cards created per day and merchant, default range and channels."""
    return ur.loyalty_cards_by_day(loyalty_card_summary(spark, folder), resolve_range(_config()))


def loyalty_card_share(spark: SparkSession, folder: str) -> DataFrame:
    """Merchant mix of active, linked loyalty cards with shares, default range and channels."""
    return ur.loyalty_card_share(loyalty_card_summary(spark, folder), resolve_range(_config()))


def linked_share_by_merchant(spark: SparkSession, folder: str) -> DataFrame:
    """Active loyalty cards with an active link against all active cards, per merchant."""
    return ur.linked_share_by_merchant(loyalty_card_summary(spark, folder))


# Transaction page


def total_spend_by_merchant(spark: SparkSession, folder: str) -> DataFrame:
    """Headline: all-time clean spend per merchant in pounds, with a label."""
    return tx.total_spend_by_merchant(clean_transactions(spark, folder), _config())


def average_spend_by_merchant(spark: SparkSession, folder: str) -> DataFrame:
    """Headline: all-time mean spend per clean transaction per merchant, with a label."""
    return tx.average_spend_by_merchant(clean_transactions(spark, folder), _config())


def transactions_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Clean transactions (with a reference) per day and merchant in the default range."""
    return tx.transactions_by_day(clean_transactions(spark, folder), resolve_range(_config()))


def active_users_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct users with a clean transaction per month and merchant in the default range."""
    return tx.active_users_by_month(_activity(spark, folder), resolve_range(_config()))


def active_users_month_over_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly active users per merchant with the previous month's value and the change."""
    monthly = tx.active_users_by_month(_activity(spark, folder), _open_range(_config()))
    return tx.active_users_month_over_month(monthly)


def rolling_7_day_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing seven-day clean transaction count per merchant and day."""
    daily = tx.transactions_by_day(clean_transactions(spark, folder), _open_range(_config()))
    return tx.rolling_7_day_transactions(daily)


def daily_spend_by_merchant(spark: SparkSession, folder: str) -> DataFrame:
    """Clean spend and rows per day and merchant."""
    return tx.daily_spend_by_merchant(clean_transactions(spark, folder), _config())


def monthly_spend_by_merchant(spark: SparkSession, folder: str) -> DataFrame:
    """Total and average clean spend and rows per month and merchant."""
    return tx.monthly_spend_by_merchant(clean_transactions(spark, folder), _config())


def daily_active_users_by_merchant(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct users with a clean transaction per day and merchant."""
    return tx.daily_active_users_by_merchant(_activity(spark, folder))


def merchant_spend_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each merchant's share of clean spend in the default range."""
    config = _config()
    return tx.merchant_spend_share(clean_transactions(spark, folder), resolve_range(config), config)


def spend_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Clean spend, rows and distinct spenders per merchant and spender channel."""
    source = _source(spark, folder)
    config = _config()
    clean = datasets.clean_transactions(source, config)
    return tx.spend_by_channel(clean, source.table("users"), source.table("client_apps"), config)


def first_transaction_by_user(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's first and latest clean transaction and row count per merchant."""
    return tx.first_transaction_by_user(clean_transactions(spark, folder))


def top_spenders_by_merchant(spark: SparkSession, folder: str) -> DataFrame:
    """The ten users with the highest clean spend per merchant (ties share a rank)."""
    return tx.top_spenders_by_merchant(clean_transactions(spark, folder), _config(), k=10)


def repeated_transaction_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Merchant transaction references on two or more clean rows."""
    return tx.repeated_transaction_ids(clean_transactions(spark, folder))


def users_with_many_loyalty_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Users whose clean rows at one merchant carry two or more loyalty ids."""
    return tx.users_with_many_loyalty_ids(clean_transactions(spark, folder))


def cross_merchant_users(spark: SparkSession, folder: str) -> DataFrame:
    """Users with clean transactions at both merchants of each merchant pair."""
    return tx.cross_merchant_users(_activity(spark, folder))


def signup_cohort_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Active users per sign-up month and transaction month."""
    source = _source(spark, folder)
    clean = datasets.clean_activity(source, _config())
    return tx.signup_cohort_activity(clean, source.table("users"))


# Data quality


def tester_users(spark: SparkSession, folder: str) -> DataFrame:
    """Tester accounts: users whose email matches a tester pattern."""
    return quality.tester_users(_source(spark, folder), _config())


def user_identities(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: channel, counted identity, consent state and tester flag."""
    return quality.user_identities(_source(spark, folder), _config())


def dangling_references(spark: SparkSession, folder: str) -> DataFrame:
    """Per reference between source tables: NULL keys and keys pointing at nothing."""
    return quality.dangling_references(_source(spark, folder))


def duplicate_transaction_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of export rows equal in all columns, with their number of copies."""
    return quality.duplicate_transaction_rows(_source(spark, folder))


def transaction_date_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Export rows dated missing, before 2000, or after their export."""
    return quality.transaction_date_outliers(_source(spark, folder))


def late_transaction_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Per export day: rows, rows more than seven days late, undated and ahead rows."""
    return quality.late_transaction_arrivals(_source(spark, folder), lateness_days=7)


def transaction_exclusion_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Export rows counted by the first rule that excludes them, plus those kept."""
    return quality.transaction_exclusion_audit(_source(spark, folder), _config())


def loyalty_card_link_states(spark: SparkSession, folder: str) -> DataFrame:
    """Each loyalty card's distinct link states, NULL without a link row."""
    return quality.loyalty_card_link_states(_source(spark, folder))


def unexpired_payment_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Active payment cards whose expiry month starts after as_of."""
    return quality.unexpired_payment_cards(_source(spark, folder), _config())


def payment_cards_by_expiry_month(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct active card fingerprints per issuer and expiry month."""
    return quality.payment_cards_by_expiry_month(_source(spark, folder), _config())


def loyalty_cards_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """How many non-tester users hold each number of reported loyalty cards."""
    return quality.loyalty_cards_per_user(_source(spark, folder), _config())


# Archive


def archive_cutover_day(spark: SparkSession, folder: str) -> DataFrame:
    """The day the live export table took over from the archive."""
    return archive.archive_cutover_day(_source(spark, folder).table("export_transactions"), _config())


def transactions_with_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Clean transactions over the live table plus archive rows from before the cut-over."""
    return archive.transactions_with_archive(_source(spark, folder), _config())


# Estimates


def approx_active_users_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct users per month and merchant, within 5%."""
    return estimates.approx_active_users_by_month(_activity(spark, folder), _config())


def approx_daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct users per day and merchant, within 5%."""
    return estimates.approx_daily_active_users(_activity(spark, folder))


def approx_distinct_fingerprints_by_issuer(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct active, unexpired card fingerprints per issuer, within 5%."""
    source = _source(spark, folder)
    return estimates.approx_distinct_fingerprints_by_issuer(
        source.table("payment_cards"), source.table("issuers"), _config()
    )


def approx_spend_quantiles_by_merchant(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile spend per merchant."""
    return estimates.approx_spend_quantiles_by_merchant(clean_transactions(spark, folder))


# Stored snapshots and whole jobs


def user_stats_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store the user-page snapshot; return its headlines."""
    return jobs.user_stats_refresh(_source(spark, folder), _config(), _store(spark))


def transaction_stats_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store the clean-transaction snapshot; return spend headlines."""
    return jobs.transaction_stats_refresh(_source(spark, folder), _config(), _store(spark))


def user_stats_view(spark: SparkSession, folder: str) -> DataFrame:
    """The user page's range reports, served from the stored snapshot (rebuilt when stale)."""
    config = _config()
    return jobs.user_stats_view(_source(spark, folder), config, _store(spark), resolve_range(config))


def transaction_stats_view(spark: SparkSession, folder: str) -> DataFrame:
    """Daily transactions and monthly active users, served from the stored snapshot."""
    config = _config()
    return jobs.transaction_stats_view(_source(spark, folder), config, _store(spark), resolve_range(config))


def snapshot_refresh_if_stale(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild each prepared dataset's snapshot when missing or older than 60 seconds."""
    return jobs.snapshot_refresh_if_stale(_source(spark, folder), _config(), _store(spark))


# Extracts


def transaction_source_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the export table into an extract partitioned by export month; return its rows."""
    store = _store(spark)
    snapshot = extracts.extract_transactions(_source(spark, folder), store)
    return extracts.read_transaction_extract(store, snapshot)


def account_source_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the ten account tables into one published extract; return row counts."""
    snapshot = extracts.extract_account_tables(_source(spark, folder), _store(spark))
    return extracts.extract_row_counts(snapshot, spark)


# A caller-supplied statement: export rows per merchant slug and status.
EXPORT_STATUS_SQL = """
SELECT provider_slug, status, COUNT(*) AS row_count, SUM(spend_amount) AS spend_minor,
       MIN(created_at) AS first_created_at, MAX(created_at) AS last_created_at
FROM export_transactions
GROUP BY provider_slug, status
"""


def source_query_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Run a caller-supplied statement over the source tables (here: exports per slug and status)."""
    return extracts.run_source_query(spark, _source(spark, folder), EXPORT_STATUS_SQL, ["export_transactions"])


# Streams: each reads the table's files as a stream until none are left,
# keeping its sink and checkpoint under the shared folder so that a re-run
# resumes rather than starts over.

STREAM_LAYOUT = "v1"


def _stream_dirs(spark: SparkSession, folder: str, name: str) -> tuple[str, str]:
    stream_id = f"{_source(spark, folder).source_id}-{_config().rules_id}"
    base = shared_dir(spark, "streams", name, STREAM_LAYOUT, stream_id)
    return f"{base}/sink", f"{base}/checkpoint"


def _file_stream(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return exports_stream.read_export_stream(spark, f"{folder}/{table}*.parquet", table)


def streaming_clean_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Clean transactions kept current from the export files as a stream."""
    config = _config()
    sink, checkpoint = _stream_dirs(spark, folder, "clean_transactions")
    merged = exports_stream.clean_export_stream(
        _file_stream(spark, folder, "export_transactions"), _source(spark, folder).table("users"), config
    )
    exports_stream.start_append(exports_stream.clean_rows(merged, config), sink, checkpoint).awaitTermination()
    return spark.read.parquet(sink)


def _keyed_stream(spark, folder, name, aggregated, keys, values) -> DataFrame:
    result, checkpoint = _stream_dirs(spark, folder, name)
    exports_stream.start_keyed_updates(aggregated, result, checkpoint).awaitTermination()
    return exports_stream.read_keyed_results(spark, result, keys, values, aggregated.schema)


def _merged_exports(spark: SparkSession, folder: str) -> DataFrame:
    return exports_stream.clean_export_stream(
        _file_stream(spark, folder, "export_transactions"), _source(spark, folder).table("users"), _config()
    )


def streaming_transactions_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Daily clean transaction counts per merchant kept current from a stream."""
    counts = exports_stream.transactions_by_day_stream(_merged_exports(spark, folder), _config())
    return _keyed_stream(
        spark, folder, "transactions_by_day", counts, ["transaction_day", "merchant"], ["transaction_count"]
    ).orderBy("merchant", "transaction_day")


def streaming_active_users_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly active users per merchant kept current from a stream."""
    counts = exports_stream.active_users_by_month_stream(
        _file_stream(spark, folder, "export_transactions"), _source(spark, folder).table("users"), _config()
    )
    return _keyed_stream(
        spark, folder, "active_users_by_month", counts, ["transaction_month", "merchant"], ["user_count"]
    ).orderBy("merchant", "transaction_month")


def streaming_daily_spend_by_merchant(spark: SparkSession, folder: str) -> DataFrame:
    """Daily clean spend per merchant kept current from a stream."""
    config = _config()
    totals = exports_stream.daily_spend_stream(_merged_exports(spark, folder), config)
    latest = _keyed_stream(
        spark, folder, "daily_spend_by_merchant", totals, ["transaction_day", "merchant"], ["spend_minor", "row_count"]
    )
    return exports_stream.with_daily_spend(latest, config).orderBy("merchant", "transaction_day")


def streaming_spend_by_merchant(spark: SparkSession, folder: str) -> DataFrame:
    """Running total and average spend per merchant from a stream."""
    config = _config()
    totals = exports_stream.spend_by_merchant_stream(_merged_exports(spark, folder), config)
    latest = _keyed_stream(spark, folder, "spend_by_merchant", totals, ["merchant"], ["spend_minor", "row_count"])
    return exports_stream.with_spend_labels(latest, config).orderBy("merchant")


def streaming_user_signups_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Daily sign-up identities per channel kept current from a stream of users."""
    source = _source(spark, folder)
    counts = signups_stream.signups_by_day_stream(
        _file_stream(spark, folder, "users"), source.table("client_apps"), source.table("consents"), _config()
    )
    return _keyed_stream(
        spark, folder, "user_signups_by_day", counts, ["channel", "creation_date"], ["user_count"]
    ).orderBy("channel", "creation_date")


# Account groups


def card_sharing_user_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of users tied by holding the same physical payment card or loyalty card."""
    shared_dir(spark)
    return groups.card_sharing_user_groups(_source(spark, folder))


def identity_user_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of users tied by a partner identity or a merchant loyalty account."""
    shared_dir(spark)
    source = _source(spark, folder)
    return groups.identity_user_groups(source.table("users"), datasets.clean_activity(source, _config()))


# Stored tables kept current by merging


def clean_transactions_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge changed export rows into the stored clean-transaction table; return it."""
    result = incremental.clean_transactions_upsert(_source(spark, folder), _config(), _store(spark))
    return incremental.stored_clean_transactions(result.table)


def user_summary_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge changed groups into the stored daily user summary; return it."""
    return incremental.user_summary_merge(_source(spark, folder), _config(), _store(spark)).table


# Forecasts and risk scores


def merchant_volume_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Expected daily clean transactions per merchant for the four weeks after as_of."""
    config = _config()
    return forecast.merchant_volume_forecast(clean_transactions(spark, folder), config)


def user_lapse_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Each active user's probability of no clean transaction in the next 90 days."""
    return lapse.user_lapse_risk(clean_transactions(spark, folder), _config())


def payment_card_link_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per issuer: active, unexpired payment cards and how many are linked to a loyalty card."""
    return quality.payment_card_link_coverage(_source(spark, folder), _config())


def merchant_retention_by_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Per merchant and first-purchase month, the cohort's users active again in later months."""
    return tx.merchant_retention_by_cohort(_activity(spark, folder))


def consent_lag_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per sign-up day of partner users: consents given and days from joining to first consent."""
    return quality.consent_lag_by_day(_source(spark, folder), _config())


def new_users_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per merchant and day, users whose first clean transaction there falls on that day."""
    return tx.new_users_by_day(_activity(spark, folder))


# Take-up of cards and links


def onboarding_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """How far users get per sign-up month and channel: consent, payment card, linked card, purchase."""
    return members.onboarding_funnel(_source(spark, folder), _config())


def links_lost_to_expiry(spark: SparkSession, folder: str) -> DataFrame:
    """When active loyalty cards lose their last working payment card to expiry, per month and merchant."""
    return members.links_lost_to_expiry(_source(spark, folder), _config())


def linked_member_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Buyers and spend of members with a linked loyalty card against members without one."""
    return members.linked_member_spend(_source(spark, folder), _config())


def transaction_user_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """The likely user of each clean transaction without a known one, from its loyalty account."""
    return members.transaction_user_recovery(_source(spark, folder), _config())


# Alerts


def implausible_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Clean transactions of more than a thousand times the merchant's median."""
    return alerts.implausible_spend(clean_transactions(spark, folder), _config())


def export_feed_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Exported rows per merchant and day, with days that are far off the same weekday before."""
    return alerts.export_feed_alerts(_source(spark, folder), _config())


# Erasure


def user_data_erasure(spark: SparkSession, folder: str) -> DataFrame:
    """Store the tables that hold personal data, erase the testers from the stored copies and report the rows removed."""
    source, store = _source(spark, folder), _store(spark)
    erasure.store_tables(source, store)
    return erasure.erase_users(source.source_id, quality.tester_users(source, _config()), store)
