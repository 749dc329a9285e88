"""Declared schemas of the raw inputs and the warehouse result tables.

Column names, order and types are fixed: raw tables keep the types they are
delivered with (dates stay strings, ``ppp`` is a string in ``policy_benefit`` and ``bpp`` a
string in ``prem_std_real``), and warehouse inserts are positional, so order matters.
"""

from __future__ import annotations

from pyspark.sql import types as T


_SIMPLE_TYPES = {
    "smallint": T.ShortType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "string": T.StringType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
}


def _type(name: str) -> T.DataType:
    name = name.strip()
    if name.startswith("decimal("):
        precision, scale = name[len("decimal("):-1].split(",")
        return T.DecimalType(int(precision), int(scale))
    return _SIMPLE_TYPES[name]


def _schema(spec: str) -> T.StructType:
    """Schema from ``"name type, name type, ..."`` (decimal types written ``decimal(p,s)``)."""
    fields = []
    for part in spec.replace(", ", ";").split(";"):
        name, type_name = part.strip().split(" ", 1)
        fields.append(T.StructField(name, _type(type_name)))
    return T.StructType(fields)


# ---------------------------------------------------------------- raw layer
RAW_SCHEMAS: dict[str, T.StructType] = {
    "mort_10_13": _schema(
        "age smallint, cl1 decimal(10,8), cl2 decimal(10,8), cl3 decimal(10,8), "
        "cl4 decimal(10,8), cl5 decimal(10,8), cl6 decimal(10,8)"
    ),
    "dd_table": _schema(
        "age smallint, male decimal(10,8), female decimal(10,8), "
        "k_male decimal(10,8), k_female decimal(10,8)"
    ),
    "pre_add_exp_ratio": _schema(
        "ppp smallint, r1 decimal(10,8), r2 decimal(10,8), r3 decimal(10,8), r4 decimal(10,8), "
        "r5 decimal(10,8), r6_ decimal(10,8), r_avg decimal(10,8), r_max decimal(10,8)"
    ),
    "prem_std_real": _schema(
        "basis_id bigint, age_buy smallint, sex string, ppp smallint, bpp string, "
        "prem decimal(14,6), nbev decimal(10,8)"
    ),
    "prem_cv_real": _schema(
        "age_buy smallint, sex string, ppp smallint, prem_cv decimal(15,7)"
    ),
    "area": _schema("id smallint, province string, city string, direction string"),
    "policy_client": _schema(
        "user_id string, name string, id_card string, phone string, sex string, "
        "birthday string, province string, city string, direction string, income int"
    ),
    "policy_benefit": _schema(
        "pol_no string, user_id string, ppp string, age_buy bigint, buy_datetime string, "
        "insur_name string, insur_code string, pol_flag smallint, elapse_date string"
    ),
    "claim_info": _schema(
        "pol_no string, user_id string, buy_datetime string, insur_code string, "
        "claim_date string, claim_item string, claim_mnt decimal(35,6)"
    ),
    "policy_surrender": _schema(
        "pol_no string, user_id string, buy_datetime string, keep_days smallint, "
        "elapse_date string"
    ),
    "pricing_basis": _schema(
        "basis_id bigint, t_age smallint, interest_rate decimal(6,4), "
        "interest_rate_cv decimal(6,4), acci_qx decimal(6,4), rdr decimal(6,4), "
        "sa decimal(12,2), average_size decimal(6,4), mortratio_prem_0 decimal(6,4), "
        "mortratio_rsv_0 decimal(6,4), mortratio_cv_0 decimal(6,4), ci_ratio decimal(6,4), "
        "b_time1_b smallint, b_time1_t smallint, b_ratio_1 decimal(6,4), b_time2_b smallint, "
        "b_time2_t smallint, b_ratio_2 decimal(6,4), mb_time smallint, mb_ration decimal(6,4), "
        "rb_per decimal(6,4), tb_per decimal(6,4), disability_ratio decimal(6,4), "
        "nursing_ratio decimal(6,4), nursing_age smallint"
    ),
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)

# ---------------------------------------------------------- warehouse layer
_D12 = "decimal(17,12)"

PREM_SRC = _schema(
    "age_buy smallint, nursing_age smallint, sex string, t_age smallint, ppp smallint, "
    "bpp smallint, interest_rate decimal(6,4), sa decimal(12,2), policy_year smallint, "
    "age smallint, "
    + ", ".join(
        f"{c} {_D12}"
        for c in (
            "qx", "kx", "qx_d", "qx_ci", "dx_d", "dx_ci", "lx", "lx_d", "cx", "cx_",
            "ci_cx", "ci_cx_", "dx", "dx_d_",
        )
    )
    + f", ppp_ smallint, bpp_ smallint, expense {_D12}, db1 {_D12}, db2_factor {_D12}, "
    f"db2 {_D12}, db3 {_D12}, db4 decimal(5,2), db5 {_D12}"
)

PREM_STD = _schema("age_buy smallint, sex string, ppp smallint, bpp smallint, prem decimal(14,6)")

_D87 = "decimal(8,7)"
_CV_HEAD = (
    "age_buy smallint, nursing_age smallint, sex string, t_age smallint, ppp smallint, "
    "bpp smallint, {rate} decimal(6,4), sa decimal(12,2), policy_year smallint, age smallint, "
    + ", ".join(
        f"{c} {_D87}"
        for c in (
            "qx", "kx", "qx_d", "qx_ci", "dx_d", "dx_ci", "lx", "lx_d", "cx", "cx_",
            "ci_cx", "ci_cx_", "dx", "dx_d_",
        )
    )
    + ", ppp_ smallint, bpp_ smallint"
)

CV_SRC = _schema(
    _CV_HEAD.format(rate="interest_rate_cv")
    + f", expense {_D87}, db1 decimal(12,2), db2_factor {_D87}, db2 decimal(17,7), "
    "db3 decimal(12,2), db4 decimal(12,2), db5 decimal(17,7), np_ decimal(12,2), "
    "pvnp decimal(17,7), pvdb1 decimal(17,7), pvdb2 decimal(17,7), pvdb3 decimal(17,7), "
    "pvdb4 decimal(17,7), pvdb5 decimal(17,7), pvr decimal(17,7), rt decimal(6,3), "
    "np decimal(17,7), sur_ben decimal(17,7), cv_1a decimal(17,7), cv_1b decimal(17,7), "
    "cv_2 decimal(17,7)"
)

PREM_CV = _schema("age_buy smallint, sex string, ppp smallint, prem_cv decimal(15,7)")

RSV_SRC = _schema(
    _CV_HEAD.format(rate="interest_rate")
    + f", db1 decimal(12,2), db2_factor {_D87}, db2 decimal(12,2), db3 decimal(12,2), "
    "db4 decimal(12,2), db5 decimal(12,2), np_ decimal(12,2), pvnp decimal(17,7), "
    "pvdb1 decimal(17,7), pvdb2 decimal(17,7), pvdb3 decimal(17,7), pvdb4 decimal(17,7), "
    "pvdb5 decimal(17,7), prem_rsv decimal(17,7), alpha decimal(17,7), beta decimal(17,7), "
    "rsv1 decimal(17,7), rsv2 decimal(17,7), rsv1_re decimal(17,7), rsv2_re decimal(17,7)"
)

WAREHOUSE_SCHEMAS: dict[str, T.StructType] = {
    "prem_src": PREM_SRC,
    "prem_std": PREM_STD,
    "cv_src": CV_SRC,
    "prem_cv": PREM_CV,
    "rsv_src": RSV_SRC,
}

# Key of one pricing cell.
CELL_KEY: tuple[str, ...] = ("basis_id", "age_buy", "sex", "ppp")

# Cells that differ in the payment term alone share these lives.
LIFE_KEY: tuple[str, ...] = CELL_KEY[:3]


def with_basis(schema: T.StructType) -> T.StructType:
    """The same schema with ``basis_id bigint`` as its first column."""
    return T.StructType([T.StructField("basis_id", T.LongType())] + list(schema.fields))
