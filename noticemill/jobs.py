"""Registry of the jobs that run on a directory of input tables, keyed by CLI name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from noticemill.plans.ingest.pull import ingest_catch_up, ingest_window
from noticemill.plans.ingest.raw_lines import landing_quarantine, landing_text_read
from noticemill.plans.ingest.replica import source_change_merge
from noticemill.plans.listings.exits import delisting_precursors
from noticemill.plans.listings.history import listing_history
from noticemill.plans.listings.lists import listing_dimension
from noticemill.plans.listings.names import (
    company_name_history,
    listing_fuzzy_match,
    listing_label_conflicts,
    listing_name_match,
)
from noticemill.plans.listings.short_names import company_short_names
from noticemill.plans.models.classifier import event_type_classifier
from noticemill.plans.models.closure import closure_risk_model
from noticemill.plans.models.forecast import score_forecast
from noticemill.plans.models.segments import company_segments
from noticemill.plans.models.topics import announcement_topics
from noticemill.plans.network.counterparties import (
    counterparty_influence,
    counterparty_risk_hops,
)
from noticemill.plans.network.identity import company_identity_clusters
from noticemill.plans.network.ownership import (
    associated_listed_company,
    company_group_members,
    cross_holding_circles,
    group_event_rollup,
    related_party_events,
)
from noticemill.plans.quality.landing_audit import (
    landing_profile,
    landing_reconcile,
    landing_volume_check,
)
from noticemill.plans.quality.repairs import event_type_suggestions, subject_id_recovery
from noticemill.plans.quality.source_audit import (
    announcement_conflicts,
    approx_delay_quantiles,
    ingest_loss_report,
    late_event_audit,
)
from noticemill.plans.results.daily import daily_announcement_run
from noticemill.plans.results.delivered import export_manifest, export_reimport
from noticemill.plans.results.enriched import event_result_enriched
from noticemill.plans.results.enrichment import (
    event_original_text,
    event_row_context,
    event_sentiment_heat,
    two_company_events,
)
from noticemill.plans.results.export import event_export_csv
from noticemill.plans.results.history import event_history_upsert, new_events_today
from noticemill.plans.results.links import event_links
from noticemill.plans.results.restatement import result_restatement
from noticemill.plans.results.table import event_result, event_result_backfill
from noticemill.plans.scores.around_events import (
    event_status_asof,
    score_change_around_events,
)
from noticemill.plans.scores.groups import group_score_report
from noticemill.plans.scores.history import company_score_summary, status_transitions
from noticemill.plans.scores.ranking import company_best_record_upsert
from noticemill.plans.scores.records import score_csv_validate
from noticemill.plans.text.amounts import announcement_amounts
from noticemill.plans.text.mentions import listed_company_mentions
from noticemill.plans.text.phrases import event_type_phrases, token_counts
from noticemill.plans.trends.coverage import (
    approx_coverage_counts,
    approx_frequent_subjects,
    hottest_events,
    search_yield,
    source_site_share,
)
from noticemill.plans.trends.sentiment import (
    company_daily_sentiment,
    event_type_rollup,
    negative_watchlist,
)
from noticemill.plans.trends.timelines import (
    event_episodes,
    event_follow_ups,
    event_spikes,
)
from noticemill.streaming.landing import stream_event_dedup, stream_ingest_landing
from noticemill.streaming.matching import stream_announcement_match
from noticemill.streaming.monitors import (
    stream_announcement_volume,
    stream_negative_alerts,
)
from noticemill.streaming.results import stream_event_result

# Every job takes (spark, data_dir). Jobs that persist data also take ``out_dir``, single-date
# jobs take ``run_date``, and streaming jobs take ``every``.
JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        daily_announcement_run,
        ingest_window,
        ingest_catch_up,
        landing_text_read,
        landing_quarantine,
        source_change_merge,
        export_manifest,
        export_reimport,
        event_row_context,
        event_links,
        event_sentiment_heat,
        two_company_events,
        event_original_text,
        event_export_csv,
        event_history_upsert,
        new_events_today,
        event_result,
        event_result_backfill,
        event_result_enriched,
        result_restatement,
        listing_history,
        listing_dimension,
        listing_label_conflicts,
        listing_name_match,
        listing_fuzzy_match,
        company_name_history,
        company_short_names,
        delisting_precursors,
        landing_reconcile,
        landing_profile,
        landing_volume_check,
        subject_id_recovery,
        event_type_suggestions,
        late_event_audit,
        approx_delay_quantiles,
        ingest_loss_report,
        announcement_conflicts,
        hottest_events,
        source_site_share,
        search_yield,
        approx_frequent_subjects,
        approx_coverage_counts,
        company_daily_sentiment,
        event_type_rollup,
        negative_watchlist,
        event_spikes,
        event_episodes,
        event_follow_ups,
        event_status_asof,
        score_change_around_events,
        company_score_summary,
        status_transitions,
        company_best_record_upsert,
        score_csv_validate,
        group_score_report,
        listed_company_mentions,
        announcement_amounts,
        token_counts,
        event_type_phrases,
        counterparty_risk_hops,
        counterparty_influence,
        company_identity_clusters,
        company_group_members,
        related_party_events,
        associated_listed_company,
        cross_holding_circles,
        group_event_rollup,
        event_type_classifier,
        closure_risk_model,
        score_forecast,
        company_segments,
        announcement_topics,
        stream_ingest_landing,
        stream_event_dedup,
        stream_announcement_match,
        stream_announcement_volume,
        stream_negative_alerts,
        stream_event_result,
    )
}
