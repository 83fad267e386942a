"""Configuration for alternating least squares (ALS)."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from tastegrid.functions.hashing import DEFAULT_SEED


@dataclass(frozen=True)
class AlsSettings:
    """ALS hyperparameters and execution settings.

    Attributes:
        rank: The number of latent factors in each user and movie vector.
        iterations: The number of ALS iterations. Each solves the movie vectors, then the user vectors.
        reg_param: The L2 regularization strength, scaled by the rating count of each user or movie.
        seed: The seed for the initial vectors.
        implicit: Use implicit feedback: predict whether a pair was rated, with confidence ``1 + alpha * rating``.
        alpha: See ``implicit``.
        nonnegative: Constrain all vector components to be nonnegative.
        user_blocks: The number of user partitions, derived by default from ``block_rows`` and the number of cores.
            Like the settings below, it affects the model only through floating-point rounding.
        movie_blocks: The number of movie partitions.
        checkpoint_interval: The number of iterations between checkpoints of the movie vectors to shared storage.
            Executor disks hold shuffle data for at most this many iterations.
        storage_level: The storage level for the cached rating blocks.
        block_rows: The maximum number of ratings a task should decode at once. A user has at most one entry per movie.
    """

    rank: int = 10
    iterations: int = 10
    reg_param: float = 0.1
    seed: int = DEFAULT_SEED
    implicit: bool = False
    alpha: float = 1.0
    nonnegative: bool = False
    user_blocks: int | None = None
    movie_blocks: int | None = None
    checkpoint_interval: int = 5
    storage_level: str = "MEMORY_AND_DISK"
    block_rows: int = 2_000_000

    def __post_init__(self) -> None:
        if self.rank < 1 or self.iterations < 1:
            raise ValueError(
                f"rank and iterations must be at least 1, got {self.rank} and {self.iterations}"
            )
        if self.checkpoint_interval < 1:
            raise ValueError(
                f"checkpoint_interval must be at least 1, got {self.checkpoint_interval}"
            )
        if not self.alpha > 0:
            raise ValueError(f"alpha must be positive, got {self.alpha}")
        if not self.reg_param > 0:
            raise ValueError(
                f"reg_param must be positive, or short histories have no solution; got {self.reg_param}"
            )

    def bare(self) -> AlsSettings:
        """Return a plain ``AlsSettings`` copy, so subclass methods and their references are not serialized to tasks."""
        return AlsSettings(**asdict(self))

    @property
    def vector_bytes(self) -> int:
        """The approximate size in bytes of one row of a vector table."""
        return 64 + 4 * self.rank
