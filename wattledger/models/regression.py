"""Regress a unit's low-output share on its age, controlling for its size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_N_COEFFICIENTS = 3
# Predictors whose squared correlation is this close to 1 count as collinear.
_COLLINEARITY_TOLERANCE = 1e-12


def fit_age_effect(shares: DataFrame) -> DataFrame:
    """Fit an OLS regression of ``low_share`` on ``age_years`` and nominal capacity in gigawatts.

    With two predictors the fit has a closed form in the means and covariances, so it takes a single
    aggregation. Each term has a ``coefficient`` and a ``std_error``, both null unless there are more
    units than terms and the solution is unique.
    """
    age = F.col("age_years")
    size = F.col("nominal") / 1000
    share = F.col("low_share")
    n_units = F.count("*")
    mean_age = F.avg(age)
    mean_size = F.avg(size)
    var_age = F.var_pop(age)
    var_size = F.var_pop(size)
    cov_age_size = F.covar_pop(age, size)
    cov_age_share = F.covar_pop(age, share)
    cov_size_share = F.covar_pop(size, share)

    determinant = var_age * var_size - cov_age_size * cov_age_size
    is_estimable = (
        (n_units > _N_COEFFICIENTS)
        & (F.min(age) < F.max(age))
        & (F.min(size) < F.max(size))
        & (determinant > _COLLINEARITY_TOLERANCE * var_age * var_size)
    )
    age_slope = F.try_divide(
        var_size * cov_age_share - cov_age_size * cov_size_share, determinant
    )
    size_slope = F.try_divide(
        var_age * cov_size_share - cov_age_size * cov_age_share, determinant
    )
    intercept = F.avg(share) - age_slope * mean_age - size_slope * mean_size
    var_residual = (
        F.var_pop(share) - age_slope * cov_age_share - size_slope * cov_size_share
    )
    variance_scale = F.try_divide(
        F.greatest(var_residual, F.lit(0.0)), (n_units - _N_COEFFICIENTS) * determinant
    )
    mean_correction = (
        mean_age * mean_age * var_size
        - 2 * mean_age * mean_size * cov_age_size
        + mean_size * mean_size * var_age
    )

    def build_term(name: str, coefficient: Column, cofactor: Column) -> Column:
        return F.struct(
            F.lit(name).alias("term"),
            F.when(is_estimable, coefficient).alias("coefficient"),
            F.when(is_estimable, F.sqrt(variance_scale * cofactor)).alias("std_error"),
            n_units.alias("observations"),
        )

    terms = F.array(
        build_term("intercept", intercept, determinant + mean_correction),
        build_term("age_years", age_slope, var_size),
        build_term("nominal_gw", size_slope, var_age),
    )
    return shares.agg(terms.alias("terms")).select(F.inline("terms"))
