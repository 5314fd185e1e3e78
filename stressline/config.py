"""Default parameters and the fixed vocabulary of the scoring model."""

from __future__ import annotations

# The ten component scores, in the order that also breaks ties between movers.
COMPONENTS = (
    "capital_flow",
    "revenue_reality",
    "model_economics",
    "narrative",
    "macro_liquidity",
    "dispersion",
    "crowding",
    "volatility",
    "pricing_pressure",
    "expectation_load",
)

# Display names of the ten components.
COMPONENT_LABELS = {
    "capital_flow": "Capital Flow",
    "revenue_reality": "Revenue Reality",
    "model_economics": "Model Economics",
    "narrative": "Narrative",
    "macro_liquidity": "Macro Liquidity",
    "dispersion": "Dispersion",
    "crowding": "Crowding",
    "volatility": "Volatility",
    "pricing_pressure": "Pricing Pressure",
    "expectation_load": "Expectation Load",
}

# Stress regimes: lower bound (inclusive), upper bound (exclusive), label.
# Anything outside these ranges (80 and above, negatives, NaN) is Fragile.
REGIMES = (
    (0.0, 20.0, "Calm"),
    (20.0, 40.0, "Warming"),
    (40.0, 60.0, "Elevated"),
    (60.0, 80.0, "Stressed"),
)
FALLBACK_REGIME = "Fragile"

# Interpretation class of each regime.
INTERPRETATIONS = {
    "Calm": "stable",
    "Warming": "stable",
    "Elevated": "building",
    "Stressed": "high",
    "Fragile": "fragile",
}

ROLES = ("member", "benchmark", "context")

# Rolling windows, in rows of the series they run over.
MARKET_WINDOW = 21
TRADING_DAYS_PER_YEAR = 252
CORRELATION_WINDOW = 63
DRAWDOWN_WINDOW = 63
DRAWDOWN_MIN_ROWS = 10

# Scoring.
SCORE_WINDOW = 104
WINSOR_QUANTILES = (0.05, 0.95)
MAD_SCALE = 1.4826
LOGISTIC_CLIP = 20.0

# Filings and narrative.
FILINGS_PER_TICKER = 4
PERIODIC_FORMS = ("10-K", "10-Q")
FILING_STALE_DAYS = 91
NARRATIVE_CARRY_WEEKS = 13
RATIO_SMOOTH_ROWS = 4
RATIO_TREND_ROWS = 13
LEXICON_CATEGORIES = ("ai", "efficiency", "transform", "pricing", "risk")

# Backtest.
SIGNAL_THRESHOLD = 70.0
SIGNAL_LOOKBACK_ROWS = 30
EVENT_QUANTILE = 0.1
OUTCOME_WEEKS = 13
EPISODES = 10
EPISODE_COMPONENTS = 5
SWEEP_THRESHOLDS = tuple(float(t) for t in range(50, 95, 5))

# Report.
MOVERS_TOP_N = 5
DELTA_SIGMA_WINDOW = 104
DELTA_SIGMA_MIN_ROWS = 10
CHART_START = "2022-10-01"
PROFILE_ROWS = 60
PROFILE_WIDTH = 40
PROFILE_LEVELS = 9

# Macro series the model reads.
SPREAD_SERIES = "hy_spread"
VOL_SERIES = "vix"
