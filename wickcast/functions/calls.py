"""Expressions that map returns and probabilities to a direction class (1 = up, 0 = down)."""

from wickcast.settings import CLASS_NAMES

# Baseline: predict that the last window's trend continues. A flat window counts as down.
MOMENTUM_PREDICTION = "if(window_return > 0, 1, 0)"


def direction_label(return_expr: str, threshold: float | str) -> str:
    """Label a return as 1 if above ``threshold``, 0 if below ``-threshold``, otherwise NULL."""
    threshold_expr = (
        threshold if isinstance(threshold, str) else f"{float(threshold)!r}D"
    )
    return f"CASE WHEN {return_expr} > {threshold_expr} THEN 1 WHEN {return_expr} < -({threshold_expr}) THEN 0 END"


def predicted_class(prob_up: str) -> str:
    return f"int({prob_up} > 0.5D)"


def class_name(label: str) -> str:
    down, up = CLASS_NAMES
    return f"CASE {label} WHEN 1 THEN '{up}' WHEN 0 THEN '{down}' END"
