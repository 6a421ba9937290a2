"""Registry of the jobs available from the CLI, keyed by command name."""

from batchyard.plans.custom import counted, declared, external
from batchyard.plans.database import imports, page_views, referrers
from batchyard.plans.feeds import joins, lookups, shaping
from batchyard.plans.formats import census, chunks, handoff
from batchyard.plans.history import conversion, diagnosis, records, timings, trace
from batchyard.plans.index import build, changes, incremental
from batchyard.plans.logs import events, masking
from batchyard.plans.logs import archive as log_archive
from batchyard.plans.retail import (
    cleaning,
    flow,
    generator,
    pages,
    ratings,
    recommender,
    regions,
    scripts,
    statistics,
)
from batchyard.plans.sorting import benchmark, cuts, dumps, secondary, sort, validation
from batchyard.plans.storage import archive, folders, mirror, planning, usage
from batchyard.plans.synthetic import halton, random_data
from batchyard.plans.text import counting
from batchyard.sources.tagged import read_tagged, read_xml
from batchyard.streaming.documents import DocumentUpsert
from batchyard.streaming.late_events import LateEventFilter
from batchyard.streaming.logs import LogCollector
from batchyard.streaming.retail import RetailIngest, SlidingSales
from batchyard.streaming.task_counters import HourlyAttempts, RollingTaskCounters

# Jobs that write their own output.
BATCH_JOBS = {
    "retail-generate": generator.run_generator,
    "retail-clean": cleaning.run_cleaner,
    "retail-line-items": cleaning.run_line_items,
    "retail-summary": statistics.run_summary,
    "retail-scripts": scripts.run_scripts,
    "retail-ratings": ratings.run_rating_view,
    "retail-recommend": recommender.run_recommender,
    "retail-pages": pages.run_customer_pages,
    "retail-flow": flow.run_retail_flow,
    "retail-product-map": regions.run_product_map,
    "retail-geo-regions": regions.run_geo_regions,
    "retail-taste-clusters": regions.run_taste_clusters,
    "word-count": counting.run_word_count,
    "word-count-tree": counting.run_multi_file_word_count,
    "word-histogram": counting.run_word_histogram,
    "grep": counting.run_grep,
    "random-text": random_data.run_random_text,
    "random-bytes": random_data.run_random_bytes,
    "sort-hash": sort.run_hash_sort,
    "sort-total": sort.run_total_sort,
    "sort-validate": validation.run_sort_validation,
    "sort-secondary": secondary.run_secondary_sort,
    "sort-fields": shaping.run_key_field_sort,
    "sort-cut-points": cuts.store_cut_points,
    "sort-order-audit": dumps.store_order_audit,
    "sort-reconcile": dumps.store_reconciliation,
    "sort-merge-runs": dumps.store_merged_runs,
    "benchmark": benchmark.run_benchmark,
    "benchmark-generate": benchmark.run_generate,
    "benchmark-sort": benchmark.run_sort,
    "benchmark-validate": benchmark.run_validate,
    "join": joins.run_merge_join,
    "join-tagged": joins.run_tagged_join,
    "keys-store": lookups.run_key_set,
    "pairs-store": lookups.run_sorted_store,
    "select-fields": shaping.run_field_select,
    "partition-fields": shaping.run_key_field_partition,
    "command-job": external.run_command_job,
    "command-aggregate": external.run_command_aggregate,
    "counted-map": counted.store_counted_map,
    "customer-figures": handoff.store_customer_figures,
    "rank-counts": handoff.run_rank_counts,
    "value-histogram": referrers.store_value_histogram,
    "line-chunks": chunks.run_line_chunks,
    "line-offsets": chunks.run_line_offsets,
    "history-attributes": records.run_attributes,
    "history-events": conversion.run_conversion,
    "history-counters": records.run_counter_table,
    "history-topology": records.run_topology,
    "history-task-summary": records.run_task_summary,
    "history-diagnosis": diagnosis.store_diagnosis,
    "history-deskew": trace.store_deskewed,
    "history-trace": trace.store_job_trace,
    "log-events": events.run_event_table,
    "log-anonymize": masking.run_anonymizer,
    "log-grep": log_archive.run_log_grep,
    "log-route": log_archive.run_log_router,
    "documents-apply": changes.run_apply_changes,
    "index-build": build.run_index_build,
    "index-update": incremental.run_index_update,
    "index-deal": build.run_round_robin_shards,
    "listing-sync-plan": planning.store_sync_plan,
    "listing-copy-batches": planning.store_copy_batches,
    "listing-sizes": usage.store_size_distribution,
    "mirror": mirror.run_mirror,
    "archive": archive.run_archive,
    "archive-extract": archive.run_extract,
    "db-page-views": page_views.run_page_views,
    "db-import": imports.run_import,
    "db-export": imports.run_export,
}

# Jobs that only return a DataFrame, which the CLI saves or displays.
REPORTS = {
    "retail-statistics": statistics.run_statistics,
    "retail-similarity": recommender.product_similarity,
    "retail-numeric-ids": statistics.numeric_ids,
    "retail-customer-estimates": statistics.estimate_customers,
    "pi": halton.estimate_pi,
    "sort-fingerprints": dumps.fingerprints,
    "join-counters": joins.run_join_counters,
    "keys-check": lookups.run_key_check,
    "pairs-closest": lookups.run_closest_keys,
    "aggregate": declared.run_declared_aggregates,
    "record-counts": census.run_record_counts,
    "tagged-records": read_tagged,
    "xml-records": read_xml,
    "history-workload": trace.replay_workload,
    "history-errors": diagnosis.packed_errors,
    "history-runtimes": timings.runtime_distributions,
    "history-attempt-times": timings.attempt_distributions,
    "history-phases": timings.phase_summary,
    "history-phase-times": timings.phase_distributions,
    "history-phase-spreads": timings.phase_spreads,
    "history-job-ages": timings.running_job_ages,
    "history-failures": diagnosis.failures_by_host,
    "history-tries": diagnosis.tries_to_succeed,
    "history-reducer-skew": diagnosis.reducer_skew,
    "log-pseudonymize": masking.pseudonymize,
    "listing-usage": usage.usage_by_owner,
    "listing-folder-usage": folders.folder_usage,
    "listing-ownership": folders.ownership_changes,
    "db-plan-splits": imports.plan_integer_splits,
}

# Streaming jobs that monitor an input directory.
CONTINUOUS_JOBS = {
    "stream-retail": RetailIngest,
    "stream-sliding-sales": SlidingSales,
    "stream-task-counters": RollingTaskCounters,
    "stream-hourly-attempts": HourlyAttempts,
    "stream-late-events": LateEventFilter,
    "stream-documents": DocumentUpsert,
    "stream-logs": LogCollector,
}

JOBS = {**BATCH_JOBS, **REPORTS, **CONTINUOUS_JOBS}
