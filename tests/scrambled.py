"""Generate small random tables that guarantee only the key constraints declared in the catalog.

Values are drawn from small pools so that nulls, case and whitespace variants, ties and orphaned
foreign keys occur together far more often than in real extracts. All names, numbers and documents
are synthetic.
"""

import random
from datetime import date, datetime
from decimal import Decimal

from martwright.sources import catalog

TIMESTAMPS = [
    datetime(2012, 6, 1),
    datetime(2014, 3, 1),
    datetime(2014, 3, 1, 0, 0, 1),
    datetime(2015, 3, 8, 2, 30),
    datetime(2016, 2, 29),
    datetime(2018, 2, 1),
    datetime(2019, 12, 31, 23, 59, 59),
]
SALE_TIMESTAMPS = [
    datetime(2007, 12, 31, 23, 59, 59),
    datetime(2008, 1, 1),
    datetime(2008, 1, 31, 12),
    datetime(2008, 2, 1),
    datetime(2009, 1, 1),
]
VALID_DATE_KEYS = [
    20061105,
    20070630,
    20070701,
    20071224,
    20080229,
    20080630,
    20080701,
    20000229,
]
INVALID_DATE_KEYS = [
    0,
    -20080101,
    9990101,
    20070229,
    19000229,
    20081301,
    20080431,
    20080700,
    120080101,
]
MODELS = [
    "Mountain-100",
    "Mountain-200",
    "Road-650",
    "Touring-1000",
    "Lock",
    " Lock",
    "Émail",
    "😀",
]


class _RandomDataGenerator(random.Random):
    def one(self, *values):
        return self.choice(values)

    def maybe(self, *values, null=0.1):
        return None if self.random() < null else self.choice(values)

    def mostly(self, common_value, *rare_values):
        return common_value if self.random() < 0.9 else self.choice(rare_values)

    def spelt(self, text):
        return text and self.mostly(
            text, text.lower(), text.upper(), f"{text}  ", f"{text} "
        )

    def code(self, *codes):
        return self.spelt(self.maybe(*codes))

    def records(self, make_record, max_count):
        return self.maybe(
            [self.maybe(make_record()) for _ in range(self.randint(0, max_count))]
        )

    def table(self, make_row, num_rows, key_columns=(), copies=True):
        """Generate rows in random order. Rows that match on ``key_columns`` are exact duplicates."""
        rows = [make_row(index) for index in range(num_rows)]
        if key_columns:
            rows = list(
                {tuple(row[name] for name in key_columns): row for row in rows}.values()
            )
        rows += self.sample(rows, len(rows) // 10) if copies else []
        self.shuffle(rows)
        return rows


def _generate_warehouse_tables(rng):
    def make_amount():
        return Decimal(rng.one("0", "0.0001", "19.99", "19.99", "2500", "-5"))

    def make_date_key():
        return rng.mostly(rng.choice(VALID_DATE_KEYS), *INVALID_DATE_KEYS)

    def make_sale(_):
        order_id = rng.randrange(120)
        amount_columns = "unit_price extended_amount product_standard_cost total_product_cost sales_amount"
        return {
            "sales_order_number": rng.mostly(
                rng.spelt(f"SO{order_id}"), "", "L" * 21, "L" * 20 + " "
            ),
            "sales_order_line_number": rng.mostly(
                rng.randint(1, 5), -1, 63, 64, 255, 256
            ),
            "revision_number": rng.mostly(rng.randint(1, 3), -1, 0, 300),
            "product_key": rng.randrange(26),
            "order_date_key": rng.mostly(
                VALID_DATE_KEYS[order_id % len(VALID_DATE_KEYS)],
                make_date_key(),
                *INVALID_DATE_KEYS,
            ),
            "due_date_key": make_date_key(),
            "ship_date_key": make_date_key(),
            "customer_key": rng.mostly(order_id % 45 - 5, 1, 99),
            "promotion_key": 1,
            "currency_key": rng.one(1, 2),
            "sales_territory_key": rng.mostly(rng.randrange(4), 9),
            "order_quantity": rng.one(0, 1, 1, 1, 2, 3, -1),
            **{
                name: make_amount()
                for name in [*amount_columns.split(), "tax_amt", "freight"]
            },
            "unit_price_discount_pct": 0.1,
            "discount_amount": rng.mostly(
                rng.one(0.0, 0.1, 0.7), -0.0, float("nan"), float("inf")
            ),
            "carrier_tracking_number": rng.mostly(None, "T" * 26, "T" * 25 + " "),
            "customer_po_number": rng.mostly(None, "😀" * 25, "P" * 26),
            **{
                name: rng.maybe(*SALE_TIMESTAMPS)
                for name in ("order_date", "due_date", "ship_date")
            },
            "recorded_at": rng.choice(SALE_TIMESTAMPS),
        }

    def make_customer(index):
        string_columns = [
            field.name
            for field in catalog.CUSTOMERS.schema
            if field.dataType.typeName() == "string"
        ]
        count_columns = (
            "total_children",
            "number_children_at_home",
            "number_cars_owned",
        )
        return {
            **{
                name: rng.mostly("x", None, "", "x  ", "é" * rng.one(9, 45, 130))
                for name in string_columns
            },
            **{name: rng.maybe(0, 1, 2, 4, -1, 255, 256) for name in count_columns},
            "customer_key": index - 5,
            "geography_key": rng.maybe(1, 2, 3),
            "customer_alternate_key": rng.code(
                f"AC{rng.randrange(60)}", f"É{index}", "", "😀", "ｚ"
            ),
            "first_name": rng.code("Zoé", "Zoe", " Zoe"),
            "last_name": rng.code("Ünal", ""),
            "name_style": rng.maybe(True, False),
            "birth_date": rng.maybe(
                date(1980, 2, 28), date(1980, 2, 29), date(1955, 3, 1)
            ),
            "yearly_income": rng.maybe(
                *map(Decimal, ["39999.9999", "40000", "60000", "60000.0001"])
            ),
            "date_first_purchase": rng.maybe(
                date(2007, 7, 1), date(2008, 1, 1), date(2009, 1, 1)
            ),
            "sales_territory_key": rng.mostly(rng.randrange(4), None, 9),
        }

    def make_product(index):
        return {
            "product_key": index,
            "product_alternate_key": rng.code("P1", "P2", "P3", "P4", "P5"),
            "english_product_name": rng.one(
                "Road-150", ' a, "b" ', "", "two\r\nlines\n", "ü\\", '"\0'
            ),
            "model_name": rng.code(*MODELS),
            "subcategory_name": rng.code("Road", "Locks"),
            "category_name": rng.code("Bikes", "Gear", "Gear", "Gear"),
            "finished_goods_flag": True,
            "color": "Red",
            "start_date": rng.maybe(*SALE_TIMESTAMPS, null=0.3),
            "end_date": rng.maybe(*SALE_TIMESTAMPS, null=0.3),
        }

    def make_territory(index):
        return {
            "sales_territory_key": index,
            "sales_territory_alternate_key": [None, None, 7, 8][index],
            "sales_territory_region": f"Region {index}",
            "sales_territory_country": "Land",
            "sales_territory_group": [None, "North", "North", "north "][index],
        }

    sales_key_columns = (
        "sales_order_number",
        "sales_order_line_number",
        "revision_number",
    )
    return {
        catalog.SALES: rng.table(make_sale, 1200, sales_key_columns),
        catalog.CUSTOMERS: rng.table(make_customer, 70, copies=False),
        catalog.PRODUCTS: rng.table(make_product, 25, copies=False),
        catalog.TERRITORIES: rng.table(make_territory, 4, copies=False),
    }


def _generate_insurance_tables(rng):
    def make_timestamp():
        return rng.maybe(*TIMESTAMPS, null=0.2)

    def make_policy_version(_):
        cert_number = rng.randrange(80)
        detail = {
            "mst_cert_nbr": rng.code(
                f"C{cert_number}", f"C{rng.randrange(84)}", f"C{cert_number ^ 1}"
            ),
            "orig_dt": rng.mostly(TIMESTAMPS[cert_number % 3], None, TIMESTAMPS[4]),
            "network_effect_dt": make_timestamp(),
            "deduct": rng.mostly(Decimal(100), None, Decimal(250)),
            "pay_freq_cd": rng.code("E", "M", "M"),
            "rx_group_id": rng.code("RX"),
        }
        return {
            "cert_nbr": rng.spelt(f"C{cert_number}"),
            "seq_nbr": rng.mostly(rng.randint(1, 2), -1, 3, 4096, 90000),
            "prod_cd": rng.mostly(rng.spelt(f"P{cert_number % 9}"), None, "P0", "P3"),
            "app_type": rng.code("NEW", "RENEW"),
            "curr_cd": rng.code("USD"),
            "group_name": rng.mostly("Works", None, "works"),
            "agent_id": rng.maybe(*range(13)),
            **{
                name: make_timestamp()
                for name in ("effect_dt", "expire_dt", "sold_dt", "create_dt")
            },
            "detail": rng.maybe(detail),
            "cert_documents": rng.records(
                lambda: {
                    "type_cd_id": rng.maybe(506, 507),
                    "filename": rng.code("a.pdf", "B.pdf"),
                },
                3,
            ),
        }

    def make_near_duplicate(row):
        """Copy a policy version with a space-padded key and a changed ``rx_group_id`` or null ``detail``."""
        detail = row["detail"] and {**row["detail"], "rx_group_id": "OTHER"}
        return {
            **row,
            "cert_nbr": row["cert_nbr"] + "     ",
            "detail": rng.maybe(detail),
        }

    def make_member(_):
        cert_number = rng.randrange(82)
        party_id = rng.randrange(5)
        person = {
            "name": f"Person {party_id}",
            "dob": TIMESTAMPS[0],
            "gender": rng.mostly("F", None, "f"),
        }
        return {
            "party_id": rng.mostly(party_id, None),
            "cert_nbr": rng.spelt(f"C{cert_number}"),
            "seq_nbr": rng.mostly(rng.randint(1, 2), 3, 4096),
            "member_role": rng.mostly(
                rng.spelt("DEPENDANT" if party_id > 1 else "INSURED"), "OTHER"
            ),
            "insrd_id": rng.mostly(
                cert_number * 10 + party_id, None, -7, 1234567890123
            ),
            "mst_insrd_id": rng.mostly(
                cert_number * 10 if party_id > 1 else None, None, -7, 1234567890123
            ),
            "ext_id": rng.mostly(rng.maybe(f"X{party_id}", null=0.5), "", "X" * 101),
            "effect_dt": rng.mostly(TIMESTAMPS[cert_number % 3], None, *TIMESTAMPS),
            "expire_dt": rng.mostly(TIMESTAMPS[3 + party_id % 4], None, *TIMESTAMPS),
            "id_card_ind": rng.mostly(party_id % 2, None, 999),
            "person": rng.mostly(
                person, None, {}, {"name": "N" * 101, "ssn_passport": "ZZ1"}
            ),
        }

    def make_product(index):
        def make_property():
            return {
                "val_id": rng.maybe(1, 2, 3, 4, 5),
                "prop_id": rng.maybe(2, 2, 66, 66, 9),
                "app_type": rng.code("NEW", "RENEW"),
                "prop_value": rng.code("World", "Europe"),
                "prop_desc": rng.code("Wide", "Narrow"),
                "effect_dt": make_timestamp(),
                "expire_dt": make_timestamp(),
            }

        return {
            "prod_cd": f"P{index}" if index < 8 else "p7 ",
            "prod_type": rng.spelt(
                [*["GLOBAL"] * 3, "GROUP", "GROUP", None, *["TRAVEL"] * 3][index]
            ),
            "family_code": rng.code("TRIP", "TRIP_PLATINUM", "TRIP_MULTITRIP", "MED"),
            "customer_number": rng.code("N1"),
            "properties": rng.records(make_property, 12),
        }

    def make_agent(index):
        def make_contact(*type_codes):
            return {
                "type_code": rng.code(*type_codes),
                "usage_code": rng.mostly(rng.spelt("BIZNIS"), None, "HOME"),
                "is_active": rng.maybe(True, True, True, False),
                "is_primary": rng.maybe(True, True, False),
                "phone_number": rng.code("555-0100", "555-0101"),
                "extension": rng.code("1"),
                "econtact": rng.code("a.example", "b.example"),
            }

        return {
            "agent_id": index,
            "agent_name": rng.maybe("Agency", null=0.4),
            "contact_name": rng.maybe("Contact", "", null=0.5),
            "addresses": rng.records(
                lambda: {
                    "usage_code": rng.code("MKTG", "BILL"),
                    "city": rng.code("Town", "Port"),
                },
                4,
            ),
            "phones": rng.records(lambda: make_contact("PHONE", "FAX", "CELL"), 8),
            "econtacts": rng.records(lambda: make_contact("EMAIL", "URL"), 8),
        }

    def make_card_request(index):
        edge_case_ids = [
            "",
            " 2 ",
            "+1",
            "-0",
            "004",
            "1.0",
            "1 1",
            "\t1",
            "1\n",
            "٣",
            "9" * 18,
            "9" * 19,
            "+",
        ]
        party_ids = [
            rng.mostly(str(rng.randrange(6)), *edge_case_ids)
            for _ in range(rng.randint(1, 3))
        ]
        return {
            "request_id": index,
            "cert_nbr": rng.code(f"C{rng.randrange(82)}"),
            "party_id_list": rng.maybe(",".join(party_ids), null=0.25),
            "requested_at": TIMESTAMPS[0],
        }

    versions = rng.table(make_policy_version, 190, ("cert_nbr", "seq_nbr"))
    near_duplicates = {
        (row["cert_nbr"], row["seq_nbr"]): make_near_duplicate(row)
        for row in versions[:12]
    }
    return {
        catalog.POLICY_VERSIONS: [*versions, *near_duplicates.values()],
        catalog.POLICY_MEMBERS: rng.table(make_member, 700),
        catalog.POLICY_PRODUCTS: rng.table(make_product, 9, copies=False),
        catalog.AGENTS: rng.table(make_agent, 12, copies=False),
        catalog.CARD_REQUESTS: rng.table(make_card_request, 600),
    }


def _generate_claims_tables(rng):
    def make_form_id():
        return rng.mostly(
            rng.spelt(f"F{rng.randrange(70)}"), None, "", "T" * 20, "T" * 20 + "X"
        )

    def make_reg_number():
        return rng.mostly(
            rng.spelt(f"R{rng.randrange(4)}"), None, "", " " * 20 + "R", "N" * 25
        )

    value_factories = {
        "CLIENT_CODE": lambda: rng.mostly(rng.spelt("KSTL"), None, " KSTL"),
        "REG_NUMBER": make_reg_number,
        "APPT_DATE": lambda: rng.mostly(
            rng.code("2017-02-28", "2016-12-01"),
            "2017-02-30",
            "2017-1-5",
            "0000-01-01",
            " 2017-01-05",
        ),
    }
    rows = []

    def add_records(
        source_id,
        record_kind,
        type_id,
        make_value=lambda: rng.code("v", "w"),
        make_entity_id=lambda: None,
    ):
        for _ in range(rng.mostly(1, 0, 2, 2)):
            rows.append(
                {
                    "source_id": source_id,
                    "record_kind": rng.spelt(record_kind),
                    "type_id": rng.spelt(type_id),
                    "pak_value": make_value(),
                    "entity_id": make_entity_id(),
                }
            )

    for source_id in range(100):
        add_records(
            source_id, "case", rng.mostly("APPOINTMENT", "APPEAL", None), make_form_id
        )
        for name in (
            "CLIENT_CODE",
            "PRODUCT",
            "APPT_TYPE",
            "REG_NUMBER",
            "APPT_DATE",
            "APPT_LOCATION",
        ):
            add_records(
                source_id,
                "case_prop",
                name,
                value_factories.get(name, lambda: rng.code("v", "w")),
            )
        for role, pool_size in (("INSURED", 70), ("FACILITY", 3), ("PHYSICIAN", 60)):
            add_records(
                source_id,
                "relation",
                role,
                make_entity_id=lambda pool_size=pool_size: rng.maybe(*range(pool_size)),
            )
    for source_id in range(60):
        add_records(source_id, "entity", rng.maybe("INSURED"))
        for name in ("MEMBER_NUMBER", "DOB", "GENDER", "EFFECTIVE_DATES"):
            add_records(source_id, "entity_prop", name)

    def make_claim(index):
        return {
            "claim_id": index,
            "form_id": make_form_id(),
            "claim_source_id": rng.maybe(26, 26, 3),
            "reg_num": rng.maybe(make_reg_number(), null=0.6),
            "received_at": rng.maybe(*TIMESTAMPS),
        }

    return {
        catalog.CASE_STORE: rng.table(rows.__getitem__, len(rows)),
        catalog.CLAIMS: rng.table(make_claim, 300, copies=False),
    }


def _generate_audit_tables(rng):
    def make_xml_element(tag, *texts):
        text = rng.mostly(
            rng.spelt(rng.choice(texts)), "", "a&amp;b", "<![CDATA[<x>]]>", "😀" * 130
        )
        element = f"<{tag}>{text}</{tag}>"
        return rng.mostly(
            element, "", f"<{tag}/>", f"<Deep>{element}</Deep>", f"{element}<{tag}/>"
        )

    def make_ddl_event(index):
        children = [
            make_xml_element("EventType", "DROP_TABLE", "ALTER_TABLE", "DROPS"),
            make_xml_element("SchemaName", "core"),
            make_xml_element("ObjectName", "orders", "claims"),
            make_xml_element(
                "TSQLCommand",
                "\n <Options on='1'/><CommandText>GO</CommandText><!-- c --> &#10;",
            ),
        ]
        xml = f"<EVENT_INSTANCE>{''.join(children)}</EVENT_INSTANCE>"
        xml_with_declaration = f'<?xml version="1.0" encoding="UTF-16"?>{xml}'
        return {
            "event_id": index,
            "posted_at": rng.choice(TIMESTAMPS),
            "db_user": rng.spelt(rng.one("loader", "admin")),
            "event_xml": rng.mostly(
                xml, None, "", xml[:-3], xml.lower(), xml + xml, xml_with_declaration
            ),
        }

    return {catalog.DDL_EVENTS: rng.table(make_ddl_event, 400)}


def generate_random_tables(seed):
    rng = _RandomDataGenerator(seed)
    return (
        _generate_warehouse_tables(rng)
        | _generate_insurance_tables(rng)
        | _generate_claims_tables(rng)
        | _generate_audit_tables(rng)
    )
