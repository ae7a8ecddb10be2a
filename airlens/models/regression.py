"""Ridge regression for a small number of features, fitted in a single aggregation."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from airlens.functions.numbers import total


def fit_ridge_regression(
    df: DataFrame, features: Sequence[Column], target: Column, ridge: float = 1.0
) -> Column:
    """Regress the target on non-null features plus an intercept, and return the prediction column.

    Only the Gram matrix is collected to the driver. The ridge penalty keeps the system solvable
    when a feature is constant or the input is empty. For empty input, the prediction is zero.
    """
    terms = [lit(1.0), *features]
    n_terms = len(terms)
    values_df = df.select(
        *(term.alias(f"v{i}") for i, term in enumerate([*terms, target]))
    )
    index_pairs = [(i, j) for i in range(n_terms) for j in range(i, n_terms + 1)]
    sums = values_df.selectExpr(
        *(f"coalesce(sum(v{i} * v{j}), 0)" for i, j in index_pairs)
    ).first()

    gram = np.zeros((n_terms + 1, n_terms + 1))
    for (i, j), value in zip(index_pairs, sums):
        gram[i, j] = gram[j, i] = value
    weights = np.linalg.solve(
        gram[:n_terms, :n_terms] + ridge * np.eye(n_terms), gram[:n_terms, n_terms]
    )
    return total(term * float(weight) for term, weight in zip(terms, weights))
