"""SQL builders for image resize, crop and augmentation parameters, based on the ``width`` and ``height`` columns."""

import itertools
import math
from typing import NamedTuple

from lumenfold.functions.draws import uniform
from lumenfold.functions.sql import to_sql_literals

# Augmentation limits: crop area fraction, crop aspect ratio, rotation in degrees, and jitter per colour factor.
CROP_AREA_RANGE = (0.75, 1.0)
CROP_MAX_RATIO = 4 / 3
MAX_ANGLE = 15.0
MAX_JITTER = 0.2

MAX_CROP_ATTEMPTS = 10
JITTER_FACTORS = ("brightness", "contrast", "saturation")


class Draws(NamedTuple):
    """Deterministic sampler whose values depend only on the seed, the epoch (a literal or a column) and the key."""

    key: str = "photo_id"
    seed: int = 42
    epoch: int | str = 1

    def uniform(
        self, salt: str, low: float = 0.0, high: float = 1.0, attempt: str = "0"
    ) -> str:
        # Cast the epoch to a string so codegen does not inline it, which would force a recompile for every epoch.
        return uniform(
            self.seed,
            salt,
            f"string({self.epoch})",
            self.key,
            attempt,
            low=low,
            high=high,
        )


def resized_size_sql(short_side: int) -> list[str]:
    """Return SQL for ``resized_width`` and ``resized_height``, scaled to ``short_side`` at the same aspect ratio."""
    return [
        f"{short_side} * {side} div least(width, height) AS resized_{side}"
        for side in ("width", "height")
    ]


def center_crop_offsets_sql(width: str, height: str, crop_size: int) -> list[str]:
    """Return SQL for ``center_left`` and ``center_top`` of a square center crop; negative if padding is needed."""
    offset = "if({0} >= {1}, bigint(rint(({0} - {1}) / 2)), -(({1} - {0}) div 2))"
    return [
        f"{offset.format(width, crop_size)} AS center_left",
        f"{offset.format(height, crop_size)} AS center_top",
    ]


def random_crop_sql(sampler: Draws, *extra_fields: str) -> str:
    """Return SQL for a struct describing a random crop box.

    If no attempt fits, fall back to the largest center crop with an allowed aspect ratio and set ``is_central``.
    """
    log_ratio = math.log(CROP_MAX_RATIO)
    area = f"width * height * {sampler.uniform('crop area', *CROP_AREA_RANGE, attempt='attempt')}"
    ratio = f"exp({sampler.uniform('crop ratio', -log_ratio, log_ratio, attempt='attempt')})"
    candidate = f"struct(false AS is_central, rint(sqrt({area} * {ratio})) AS w, rint(sqrt({area} / {ratio})) AS h)"
    fallback = f"""struct(true AS is_central, least(width, rint(height * {CROP_MAX_RATIO}D)) AS w,
                         least(height, rint(width * {CROP_MAX_RATIO}D)) AS h)"""
    sizes = f"array_append(transform(sequence(1, {MAX_CROP_ATTEMPTS}), attempt -> {candidate}), {fallback})"
    first_fit = f"slice(filter({sizes}, box -> box.w >= 1 AND box.w <= width AND box.h >= 1 AND box.h <= height), 1, 1)"
    offsets = [
        f"floor(if(box.is_central, ({max_offset}) / 2, {sampler.uniform(name)} * ({max_offset} + 1))) AS {name}"
        for name, max_offset in (
            ("crop_left", "width - box.w"),
            ("crop_top", "height - box.h"),
        )
    ]
    fields = [
        "box.is_central AS is_central",
        *offsets,
        "bigint(box.w) AS crop_width",
        "bigint(box.h) AS crop_height",
    ]
    return f"transform({first_fit}, box -> struct({', '.join([*fields, *extra_fields])}))[0]"


def random_flip_sql(sampler: Draws) -> str:
    return f"{sampler.uniform('flip')} < 0.5 AS flipped"


def random_rotation_sql(sampler: Draws) -> str:
    return f"{sampler.uniform('angle', -MAX_ANGLE, MAX_ANGLE)} AS angle"


def color_jitter_sql(sampler: Draws) -> list[str]:
    """Return SQL for the three colour jitter factors and ``step_order``, their initials in order of application."""
    orders = [
        "".join(order)
        for order in itertools.permutations(factor[0] for factor in JITTER_FACTORS)
    ]
    return [
        *(
            f"{sampler.uniform(factor, 1 - MAX_JITTER, 1 + MAX_JITTER)} AS {factor}"
            for factor in JITTER_FACTORS
        ),
        f"elt(1 + int({sampler.uniform('step order', 0, len(orders))}), {to_sql_literals(orders)}) AS step_order",
    ]


def augmentation_params_sql(sampler: Draws, *extra_fields: str) -> str:
    """Return SQL for a struct with all parameters for one augmented view of an image."""
    return random_crop_sql(
        sampler,
        random_flip_sql(sampler),
        random_rotation_sql(sampler),
        *color_jitter_sql(sampler),
        *extra_fields,
    )
