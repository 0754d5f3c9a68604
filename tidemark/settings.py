"""Default parameters of the jobs. Every function that uses one takes it as an argument."""

# Indicator windows (rows, not calendar days).
SMA_LENGTHS = (10, 20)
EMA_SPANS = (10, 20)
RSI_LENGTH = 14
VOLUME_SMA_LENGTH = 10

# Entity linking.
FUZZY_THRESHOLD = 85.0

# Feature table.
MIN_CONFIDENCE = 0.8
NEUTRAL_SCORE = 0.0

# Sequences, split and evaluation.
SEQUENCE_LENGTH = 10
LABEL_OFFSET = 1
TRAIN_RATIO = 0.7
VALIDATION_RATIO = 0.15
DECISION_THRESHOLD = 0.5
SWEEP_SIZE = 100

# Training budget of the early-stopping fit.
MAX_EPOCHS = 300
PATIENCE = 100
LEARNING_RATE = 0.01
SEED = 42

# The 13 model features, in the order the model reads them.
FEATURE_COLUMNS = (
    "open", "close", "high", "low", "volume",
    "sma_10", "sma_20", "ema_10", "ema_20", "rsi_14",
    "daily_return", "volume_sma_10", "sentiment_score",
)

INDICATOR_COLUMNS = (
    "sma_10", "sma_20", "ema_10", "ema_20", "rsi_14", "daily_return", "volume_sma_10",
)
