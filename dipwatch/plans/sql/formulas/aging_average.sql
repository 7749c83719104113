-- One step of a moving average over rows of {mean: value, weight: 1, a: share}. A null ages the average.
lambda so_far, x: CASE
    WHEN so_far.mean IS NULL THEN x
    WHEN x.mean IS NULL THEN {mean: so_far.mean, weight: so_far.weight * (1 - x.a), a: x.a}
    ELSE {mean: (so_far.weight * (1 - x.a) * so_far.mean + x.a * x.mean) / (so_far.weight * (1 - x.a) + x.a),
          weight: x.weight, a: x.a} END
