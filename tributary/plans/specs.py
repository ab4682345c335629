"""Declarative specs of the captured source tables.

A spec says which topic carries a table's changes, which after-image fields
form the row key, and how each field is typed and named in the Silver, Gold
and current-state tables.  The three retail tables are specs like any other;
a new captured table needs only a new spec.
"""

from __future__ import annotations

from dataclasses import dataclass, field

TOPIC_PREFIX = "dbserver1.public."
# The stream job's subscription: a regular expression matched against the
# whole topic name; its dots are unescaped, as configured for the job.
SUBSCRIPTION = "dbserver1.public.*"
TRANSACTION_TOPIC = "dbserver1.transaction"


@dataclass(frozen=True)
class Field:
    """One typed field of an after image.

    ``sources`` lists source keys in order of preference; the first one that
    is present and not null is used (a table may rename a column over time).
    A name of ``None`` leaves the field out of that layer.
    """

    sources: tuple[str, ...]
    type: str
    silver: str | None
    gold: str | None
    state: str | None
    numeric_check: bool = True


@dataclass(frozen=True)
class TableSpec:
    table: str
    key: tuple[str, ...]
    fields: tuple[Field, ...]
    source_columns: tuple[tuple[str, str], ...] = field(default=())

    @property
    def topic(self) -> str:
        return TOPIC_PREFIX + self.table

    @property
    def silver_table(self) -> str:
        return self.table

    @property
    def gold_table(self) -> str:
        return "fact_sales" if self.table == "salesorder" else "dim_" + self.table

    def layer_fields(self, layer: str) -> list[tuple[Field, str]]:
        return [(f, getattr(f, layer)) for f in self.fields if getattr(f, layer)]

    def required(self, layer: str) -> str:
        """The layer's name of the first key field: rows where it is NULL are dropped."""
        for f in self.fields:
            if f.sources[0] == self.key[0]:
                return getattr(f, layer)
        raise KeyError(self.key[0])

    def read_fields(self) -> set[str]:
        """Source keys that the Silver table reads."""
        return {s for f in self.fields if f.silver for s in f.sources}

    def numeric_fields(self) -> list[tuple[str, str]]:
        """(source key, type) of every numeric field, keys included."""
        out = []
        for f in self.fields:
            if f.type != "string" and f.numeric_check:
                out.extend((s, f.type) for s in f.sources)
        return out


CUSTOMER = TableSpec(
    table="customer",
    key=("customerid",),
    fields=(
        Field(("customerid",), "bigint", "customer_id", "customerid", "customerid"),
        Field(("firstname",), "string", "first_name", "firstname", "firstname"),
        Field(("lastname",), "string", "last_name", "lastname", "lastname"),
        Field(("emailaddress",), "string", "email", "emailaddress", "emailaddress"),
    ),
    source_columns=(("customerid", "bigint"), ("firstname", "string"),
                    ("lastname", "string"), ("emailaddress", "string")),
)

PRODUCT = TableSpec(
    table="product",
    key=("productid",),
    fields=(
        Field(("productid",), "bigint", "product_id", "productid", "productid"),
        Field(("name", "productname"), "string", "product_name", "name", "name"),
        Field(("category",), "string", "category", "category", "category"),
        Field(("price", "listprice"), "double", "price", "price", "price"),
    ),
    source_columns=(("productid", "bigint"), ("productname", "string"),
                    ("category", "string"), ("listprice", "double")),
)

SALESORDER = TableSpec(
    table="salesorder",
    key=("salesorderid", "lineitem"),
    fields=(
        Field(("salesorderid",), "bigint", "order_id", "order_id", "order_id"),
        Field(("lineitem",), "bigint", None, None, "line_item"),
        Field(("customerid",), "bigint", "customer_id", "customer_id", "customer_id"),
        Field(("productid",), "bigint", "product_id", "product_id", "product_id"),
        Field(("orderqty",), "int", "quantity", "quantity", "quantity"),
        Field(("orderdate",), "string", "order_date", "order_date", "order_date"),
        Field(("lineitemtotal",), "decimal(19,4)", None, None, "line_total"),
    ),
    source_columns=(("salesorderid", "bigint"), ("orderdate", "string"),
                    ("customerid", "bigint"), ("lineitem", "bigint"),
                    ("productid", "bigint"), ("orderqty", "bigint"),
                    ("lineitemtotal", "double")),
)

RETAIL = (CUSTOMER, PRODUCT, SALESORDER)
ENTITY_TOPICS = tuple(s.topic for s in RETAIL)
