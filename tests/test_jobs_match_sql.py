"""Check each SQL-expressible job against its reference query, and check its query plans for scalability problems."""

import pytest

from haulcast.plans import (
    cleaning,
    cleaning_sql,
    collection,
    collection_sql,
    evaluation,
    evaluation_sql,
    exploration,
    exploration_sql,
    imports,
    imports_sql,
    labelling,
    labelling_sql,
    preparation,
    preparation_sql,
    scoring,
    scoring_sql,
    selection,
    selection_sql,
    synthesis,
    synthesis_sql,
    tuning,
    tuning_sql,
)
from tests.comparison import assert_matches_sql
from tests.plan_shapes import assert_scalable

SQL_BY_JOB = {
    collection.collect_cycles: collection_sql.MERGED_CYCLES,
    collection.collect_snapshots: collection_sql.MERGED_SNAPSHOTS,
    collection.cycle_merge_changes: collection_sql.CYCLE_MERGE_CHANGES,
    collection.scan_snapshot_grid: collection_sql.HOURLY_SNAPSHOT_FILES,
    collection.scan_cycle_days: collection_sql.RECENT_CYCLE_FILES,
    collection.missing_files_report: collection_sql.MISSING_FILES,
    collection.file_slot_delays: collection_sql.FILE_SLOT_DELAYS,
    collection.truck_telemetry_gaps: collection_sql.TELEMETRY_GAPS,
    collection.archive_snapshots_by_day: collection_sql.ARCHIVE_INDEX,
    imports.import_legacy_exports: imports_sql.LEGACY_CYCLES,
    labelling.label_snapshots: labelling_sql.LABELS,
    labelling.relabel_after_merge: labelling_sql.LABEL_CHANGES,
    labelling.label_repaired_snapshots: labelling_sql.REPAIRED_LABELS,
    labelling.live_prediction_error: labelling_sql.LIVE_PREDICTION_ERRORS,
    labelling.match_snapshots_to_cycles: labelling_sql.SNAPSHOT_CYCLE_PAIRS,
    labelling.label_retention: labelling_sql.SNAPSHOT_RETENTION,
    labelling.usable_cycle_share: labelling_sql.USABLE_CYCLE_RATIO,
    labelling.repair_progress: labelling_sql.REPAIRED_PROGRESS,
    labelling.two_back_refuellings: labelling_sql.SECOND_LAG_REFUELLINGS,
    labelling.cycle_plausibility_audit: labelling_sql.PLAUSIBILITY_CHECKS,
    cleaning.clean_cycles: cleaning_sql.CLEAN_CYCLES,
    cleaning.clean_snapshots: cleaning_sql.CLEAN_SNAPSHOTS,
    cleaning.cleaning_funnel: cleaning_sql.CLEANING_FUNNEL,
    cleaning.refresh_training_set: cleaning_sql.TRAINING_SET,
    exploration.table_profile: exploration_sql.TABLE_PROFILE,
    exploration.target_histogram: exploration_sql.TARGET_HISTOGRAM,
    exploration.feature_target_density: exploration_sql.FEATURE_TARGET_DENSITY,
    exploration.correlation_matrix: exploration_sql.CORRELATION_MATRIX,
    exploration.live_input_drift: exploration_sql.INPUT_DRIFT,
    exploration.source_model_coverage: exploration_sql.SOURCE_MODEL_COVERAGE,
    selection.rank_correlations: selection_sql.RANKED_CORRELATIONS,
    selection.prune_correlated_features: selection_sql.PRUNED_FEATURES,
    preparation.source_feature_vectors: preparation_sql.SOURCE_FEATURE_VECTORS,
    preparation.minmax_scale_features: preparation_sql.MINMAX_SCALED,
    preparation.standardized_feature_grids: preparation_sql.STANDARDIZED_GRIDS,
    preparation.validation_tail_split: preparation_sql.VALIDATION_TAIL,
    tuning.top_trials: tuning_sql.TOP_TRIALS,
    tuning.loss_history_tails: tuning_sql.LOSS_TAILS,
    tuning.replay_early_stopping: tuning_sql.EARLY_STOPS,
    scoring.score_with_production_model: scoring_sql.PRODUCTION_SCORES,
    scoring.score_by_available_sources: scoring_sql.SNAPSHOT_PREDICTIONS,
    scoring.production_error_by_month: scoring_sql.MONTHLY_PRODUCTION_ERRORS,
    scoring.production_permutation_importance: scoring_sql.PERMUTATION_IMPORTANCE,
    scoring.compare_with_production: scoring_sql.CANDIDATE_VS_PRODUCTION,
    scoring.rescale_to_production: scoring_sql.RESCALED_CYCLES,
    scoring.model_store_round_trip: scoring_sql.STORED_VERSIONS,
    evaluation.error_metrics: evaluation_sql.ERROR_METRICS,
    evaluation.error_direction: evaluation_sql.ERROR_DIRECTION,
    evaluation.asymmetric_batch_loss: evaluation_sql.BATCH_LOSSES,
    evaluation.error_histogram: evaluation_sql.ERROR_HISTOGRAM,
    evaluation.calibration_table: evaluation_sql.CALIBRATION,
    evaluation.holdout_originals: evaluation_sql.HOLDOUT_ORIGINALS,
    evaluation.promotion_decisions: evaluation_sql.PROMOTION_DECISIONS,
    evaluation.update_ledger: evaluation_sql.UPDATED_LEDGER,
    synthesis.encode_latent: synthesis_sql.LATENT_MEANS,
    synthesis.autoencoder_loss: synthesis_sql.AUTOENCODER_LOSSES,
}

# Jobs with a separate code path for skewed groups, mapped to a group size limit low enough to trigger it.
SKEW_THRESHOLDS = {
    labelling.label_repaired_snapshots: 30,
    labelling.live_prediction_error: 30,
    labelling.two_back_refuellings: 10,
    exploration.live_input_drift: 1000,
    tuning.loss_history_tails: 40,
    tuning.replay_early_stopping: 40,
    scoring.production_permutation_importance: 100,
    evaluation.error_metrics: 100,
    evaluation.asymmetric_batch_loss: 100,
    evaluation.holdout_originals: 1,
    evaluation.update_ledger: 1,
}


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql(spark, rough, store, written, job):
    result_df = job(spark, rough, store)
    assert_scalable(*written, result_df)
    assert_matches_sql(result_df, SQL_BY_JOB[job], rough)


@pytest.mark.parametrize("job", SKEW_THRESHOLDS)
def test_skew_handling_does_not_change_results(
    spark, rough, store, written, limit_groups, job
):
    limit_groups(SKEW_THRESHOLDS[job])
    result_df = job(spark, rough, store)
    assert_scalable(*written, result_df)
    assert_matches_sql(result_df, SQL_BY_JOB[job], rough)
