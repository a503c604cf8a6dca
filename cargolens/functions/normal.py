"""Inverse standard normal CDF as a Spark column expression.

Service levels vary per item, so the z-score is computed per row inside the
JVM with Wichura's algorithm AS 241 (PPND16, Applied Statistics 37, 1988),
accurate to about 1e-16. It is the same algorithm Python's
``statistics.NormalDist.inv_cdf`` uses, so results agree to the last bits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# AS 241 coefficients, highest power first: central region |p - 0.5| <= 0.425.
CENTRAL_NUM = [2509.0809287301226727, 33430.575583588128105, 67265.770927008700853,
               45921.953931549871457, 13731.693765509461125, 1971.5909503065514427,
               133.14166789178437745, 3.387132872796366608]
CENTRAL_DEN = [5226.495278852545925, 28729.085735721942674, 39307.89580009271061,
               21213.794301586595867, 5394.1960214247511077, 687.1870074920579083,
               42.313330701600911252, 1.0]
# Intermediate tail region, r = sqrt(-log(min(p, 1 - p))) <= 5.
NEAR_NUM = [7.7454501427834140764e-4, 0.0227238449892691845833, 0.24178072517745061177,
            1.27045825245236838258, 3.64784832476320460504, 5.7694972214606914055,
            4.6303378461565452959, 1.42343711074968357734]
NEAR_DEN = [1.05075007164441684324e-9, 5.475938084995344946e-4, 0.0151986665636164571966,
            0.14810397642748007459, 0.68976733498510000455, 1.6763848301838038494,
            2.05319162663775882187, 1.0]
# Far tail region, r > 5.
FAR_NUM = [2.01033439929228813265e-7, 2.71155556874348757815e-5, 0.0012426609473880784386,
           0.026532189526576123093, 0.29656057182850489123, 1.7848265399172913358,
           5.4637849111641143699, 6.6579046435011037772]
FAR_DEN = [2.04426310338993978564e-15, 1.4215117583164458887e-7, 1.8463183175100546818e-5,
           7.868691311456132591e-4, 0.0148753612908506148525, 0.13692988092273580531,
           0.59983220655588793769, 1.0]


def _horner(coefs: list[float], x: Column) -> Column:
    acc = F.lit(coefs[0])
    for c in coefs[1:]:
        acc = acc * x + F.lit(c)
    return acc


def normal_inv_cdf(p: Column) -> Column:
    """z with P(Z <= z) = p for 0 < p < 1; null outside that range or for null p."""
    q = p - F.lit(0.5)
    r_c = F.lit(0.180625) - q * q
    central = q * _horner(CENTRAL_NUM, r_c) / _horner(CENTRAL_DEN, r_c)
    tail_p = F.when(q <= 0, p).otherwise(F.lit(1.0) - p)
    r = F.sqrt(-F.log(tail_p))
    near = _horner(NEAR_NUM, r - F.lit(1.6)) / _horner(NEAR_DEN, r - F.lit(1.6))
    far = _horner(FAR_NUM, r - F.lit(5.0)) / _horner(FAR_DEN, r - F.lit(5.0))
    tail = F.when(r <= 5.0, near).otherwise(far)
    signed_tail = F.when(q < 0, -tail).otherwise(tail)
    inside = (p > 0) & (p < 1)
    return F.when(inside & (F.abs(q) <= 0.425), central).when(inside, signed_tail)
