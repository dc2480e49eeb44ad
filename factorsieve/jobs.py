"""Job registry. Each job takes a SparkSession and a data directory, and returns a DataFrame."""

from factorsieve.correlation.groups import comovement_groups
from factorsieve.correlation.market_component import market_component_loadings
from factorsieve.correlation.pairs import approx_correlated_pairs
from factorsieve.correlation.peers import watchlist_peers
from factorsieve.factors.momentum import momentum_history
from factorsieve.factors.profitability import trailing_year_fundamentals
from factorsieve.factors.returns import (
    compound_returns,
    daily_returns,
    intramonth_returns,
)
from factorsieve.factors.risk import max_drawdown, rolling_market_beta
from factorsieve.factors.surprise import surprise_factor
from factorsieve.factors.valuation import point_in_time_valuation, valuation_ratios
from factorsieve.factors.volatility import ewma_volatility
from factorsieve.ingest.delivery import quarantine_tickers
from factorsieve.ingest.estimates import append_estimates
from factorsieve.ingest.prices import append_prices
from factorsieve.ingest.profiles import get_or_create_sectors, upsert_securities
from factorsieve.ingest.statements import append_fundamentals
from factorsieve.maintenance.late_actuals import merge_late_actuals
from factorsieve.maintenance.month_ends import refresh_month_end_prices
from factorsieve.maintenance.profile_history import security_profile_history
from factorsieve.maintenance.restatements import (
    merge_restated_prices,
    price_restatement_audit,
)
from factorsieve.maintenance.splits import split_adjusted_prices
from factorsieve.models.bad_ticks import bar_anomaly_scores
from factorsieve.models.earnings_beats import earnings_beat_model
from factorsieve.models.factor_blend import learned_composite_score
from factorsieve.models.sectors import sector_classifier
from factorsieve.models.styles import style_clusters
from factorsieve.models.volatility import volatility_forecast
from factorsieve.plans.daily_run import feeds_to_composite_ranking
from factorsieve.plans.database_load import load_feeds_into_database
from factorsieve.plans.load import load_market_feeds, resume_interrupted_load
from factorsieve.plans.publish import publish_screens
from factorsieve.plans.report import analysis_report
from factorsieve.portfolio.long_short import optimised_factor_portfolio
from factorsieve.portfolio.market_value import (
    cap_weighted_sector_returns,
    capped_sector_weights,
)
from factorsieve.portfolio.risk_based import (
    inverse_volatility_weights,
    sector_risk_parity,
)
from factorsieve.quality.constraints import check_store_constraints
from factorsieve.quality.feeds import (
    approx_feed_cardinality,
    check_feed_constraints,
    universe_coverage,
)
from factorsieve.quality.histories import frozen_price_report, price_gap_report
from factorsieve.quality.store import audit_store_quality
from factorsieve.research.backtests import (
    composite_quintile_returns,
    factor_portfolio_backtest,
)
from factorsieve.research.distributions import (
    approx_pe_percentiles,
    approx_return_quantiles,
)
from factorsieve.research.earnings_seasons import (
    earnings_season_scorecard,
    post_earnings_drift,
    trimmed_surprise_statistics,
)
from factorsieve.research.factor_payoffs import (
    factor_information_coefficients,
    monthly_factor_premia,
)
from factorsieve.research.momentum_buckets import (
    allocation_selection_attribution,
    momentum_decile_sector_mix,
    momentum_quintile_returns,
    momentum_quintile_turnover,
)
from factorsieve.screens.attribution import sector_attribution, sector_dispersion
from factorsieve.screens.composite import (
    composite_score,
    composite_score_history,
    cross_factor_signals,
    sector_neutral_scores,
)
from factorsieve.screens.earnings import (
    earnings_beat_streaks,
    earnings_surprise,
    latest_surprise,
)
from factorsieve.screens.momentum import momentum_screen, peak_momentum
from factorsieve.screens.sector_returns import (
    sector_cumulative_returns,
    sector_monthly_returns,
    sector_return_heatmap,
    sector_return_matrix,
)
from factorsieve.screens.spikes import volatility_spike_episodes
from factorsieve.screens.value import (
    bounded_value_screen,
    deep_value_quadrants,
    value_screen,
)
from factorsieve.screens.volatility import rolling_volatility, watchlist_volatility
from factorsieve.sources.adhoc import run_sql_over_store
from factorsieve.sources.database import (
    database_round_trip,
    export_to_database,
    import_from_database,
)
from factorsieve.sources.landed import import_landed_feeds
from factorsieve.sources.market import compact_store, create_market_store
from factorsieve.streaming.lateness import stream_late_bar_report
from factorsieve.streaming.loading import stream_price_append, stream_security_upsert
from factorsieve.streaming.prices import (
    stream_live_valuation,
    stream_monthly_bars,
    stream_rolling_volatility,
)
from factorsieve.streaming.quarters import (
    stream_earnings_alerts,
    stream_statement_pairing,
)

JOBS_BY_TOPIC = {
    "Stores, files and databases": (
        run_sql_over_store,
        export_to_database,
        import_from_database,
        database_round_trip,
        load_feeds_into_database,
        import_landed_feeds,
        create_market_store,
        compact_store,
    ),
    "Loading one table": (
        quarantine_tickers,
        append_estimates,
        append_prices,
        get_or_create_sectors,
        upsert_securities,
        append_fundamentals,
    ),
    "Whole runs": (
        feeds_to_composite_ranking,
        load_market_feeds,
        resume_interrupted_load,
        publish_screens,
        analysis_report,
    ),
    "Factor tables": (
        momentum_history,
        trailing_year_fundamentals,
        daily_returns,
        intramonth_returns,
        compound_returns,
        rolling_market_beta,
        max_drawdown,
        surprise_factor,
        valuation_ratios,
        point_in_time_valuation,
        ewma_volatility,
    ),
    "Screens": (
        sector_attribution,
        sector_dispersion,
        composite_score,
        composite_score_history,
        cross_factor_signals,
        sector_neutral_scores,
        earnings_surprise,
        latest_surprise,
        earnings_beat_streaks,
        momentum_screen,
        peak_momentum,
        sector_monthly_returns,
        sector_return_matrix,
        sector_cumulative_returns,
        sector_return_heatmap,
        value_screen,
        bounded_value_screen,
        deep_value_quadrants,
        rolling_volatility,
        watchlist_volatility,
        volatility_spike_episodes,
    ),
    "Research": (
        composite_quintile_returns,
        factor_portfolio_backtest,
        approx_return_quantiles,
        approx_pe_percentiles,
        earnings_season_scorecard,
        post_earnings_drift,
        trimmed_surprise_statistics,
        factor_information_coefficients,
        monthly_factor_premia,
        momentum_quintile_returns,
        momentum_quintile_turnover,
        momentum_decile_sector_mix,
        allocation_selection_attribution,
    ),
    "Portfolios": (
        optimised_factor_portfolio,
        capped_sector_weights,
        cap_weighted_sector_returns,
        inverse_volatility_weights,
        sector_risk_parity,
    ),
    "Correlation": (
        comovement_groups,
        market_component_loadings,
        approx_correlated_pairs,
        watchlist_peers,
    ),
    "Models": (
        bar_anomaly_scores,
        earnings_beat_model,
        learned_composite_score,
        sector_classifier,
        style_clusters,
        volatility_forecast,
    ),
    "Data quality": (
        check_feed_constraints,
        universe_coverage,
        approx_feed_cardinality,
        price_gap_report,
        frozen_price_report,
        audit_store_quality,
        check_store_constraints,
    ),
    "Maintenance": (
        merge_late_actuals,
        refresh_month_end_prices,
        security_profile_history,
        price_restatement_audit,
        merge_restated_prices,
        split_adjusted_prices,
    ),
    "Streaming": (
        stream_late_bar_report,
        stream_price_append,
        stream_security_upsert,
        stream_monthly_bars,
        stream_rolling_volatility,
        stream_live_valuation,
        stream_earnings_alerts,
        stream_statement_pairing,
    ),
}

JOBS_BY_NAME = {
    job.__name__: job for topic_jobs in JOBS_BY_TOPIC.values() for job in topic_jobs
}
