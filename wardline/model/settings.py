"""Configuration for a training run."""

from dataclasses import dataclass

from wardline.functions.confusion import DEFAULT_THRESHOLD

# File in the model folder that records the training settings.
SETTINGS_FILE = "settings.json"


@dataclass(frozen=True)
class Settings:
    """Training hyperparameters and resource limits. `dropout` holds one rate per hidden layer.

    By default the preprocessor is fitted on the inputs of all rows; set `fit_on_training_rows`
    to exclude held-out rows.

    Each category adds a row of weights, and each task holds a copy of the network at 12 bytes per
    parameter. A network that exceeds `max_parameters` is rejected, never truncated.

    `n_shards` is the number of tasks an epoch is split across. By default it is derived from the
    row count, and it is always increased as needed for each shard to fit in memory.
    """

    test_size: float = 0.2
    epochs: int = 25
    batch_size: int = 64
    learning_rate: float = 0.001
    threshold: float = DEFAULT_THRESHOLD
    seed: int = 42
    hidden_units: tuple[int, ...] = (128, 64)
    dropout: tuple[float, ...] = (0.3, 0.2)
    fit_on_training_rows: bool = False
    max_parameters: int = 2**25
    n_shards: int | None = None

    def __post_init__(self):
        if (
            min(self.epochs, self.batch_size, self.learning_rate, *self.hidden_units)
            <= 0
        ):
            raise ValueError(
                "epochs, batch_size, learning_rate and hidden_units must be positive"
            )
        if self.n_shards is not None and self.n_shards <= 0:
            raise ValueError("n_shards must be positive")
        if len(self.dropout) != len(self.hidden_units):
            raise ValueError("dropout needs one rate per hidden layer")
        if not all(0 <= rate < 1 for rate in self.dropout):
            raise ValueError("A dropout rate must be at least 0 and below 1")


DEFAULT_SETTINGS = Settings()
