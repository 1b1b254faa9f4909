"""Input schemas for raw extracts from the sales, insurance, claims and audit systems.

The source systems compare text ignoring case and trailing spaces, so one code can arrive in several
variants. Extracts may contain duplicate rows, and any foreign key may be orphaned.
"""

from martwright.sources.tables import Table

# One row per delivered revision of an order line. Rows with the same line and revision are duplicates.
SALES = Table(
    "fact_internet_sales",
    """
    sales_order_number string, sales_order_line_number smallint, revision_number smallint,
    product_key bigint, order_date_key int, due_date_key int, ship_date_key int,
    customer_key bigint, promotion_key bigint, currency_key bigint, sales_territory_key bigint,
    order_quantity smallint, unit_price decimal(19,4), extended_amount decimal(19,4),
    unit_price_discount_pct double, discount_amount double, product_standard_cost decimal(19,4),
    total_product_cost decimal(19,4), sales_amount decimal(19,4), tax_amt decimal(19,4),
    freight decimal(19,4), carrier_tracking_number string, customer_po_number string,
    order_date timestamp_ntz, due_date timestamp_ntz, ship_date timestamp_ntz,
    recorded_at timestamp_ntz
    """,
)

# One row per customer_key, with the geography of the customer's address.
CUSTOMERS = Table(
    "dim_customer",
    """
    customer_key bigint, geography_key bigint, customer_alternate_key string, title string,
    first_name string, middle_name string, last_name string, name_style boolean, birth_date date,
    marital_status string, suffix string, gender string, email_address string,
    yearly_income decimal(19,4), total_children smallint, number_children_at_home smallint,
    english_education string, spanish_education string, french_education string,
    english_occupation string, spanish_occupation string, french_occupation string,
    house_owner_flag string, number_cars_owned smallint, address_line1 string,
    address_line2 string, phone string, date_first_purchase date, commute_distance string,
    city string, state_province_code string, state_province_name string,
    country_region_code string, country_region_name string, postal_code string,
    sales_territory_key bigint
    """,
)

# One row per product_key. The versions of a product share product_alternate_key.
PRODUCTS = Table(
    "dim_product",
    """
    product_key bigint, product_alternate_key string, english_product_name string,
    model_name string, subcategory_name string, category_name string,
    standard_cost decimal(19,4), list_price decimal(19,4), finished_goods_flag boolean,
    color string, product_size string, english_description string, french_description string,
    chinese_description string, arabic_description string, hebrew_description string,
    thai_description string, german_description string, japanese_description string,
    turkish_description string, start_date timestamp_ntz, end_date timestamp_ntz, status string
    """,
)

# One row per sales_territory_key.
TERRITORIES = Table(
    "dim_sales_territory",
    """
    sales_territory_key bigint, sales_territory_alternate_key bigint,
    sales_territory_region string, sales_territory_country string, sales_territory_group string
    """,
)

# One row per certificate version. Rows with the same raw cert_nbr and seq_nbr are duplicates.
POLICY_VERSIONS = Table(
    "policy_versions",
    """
    cert_nbr string, seq_nbr int, prod_cd string, app_type string, curr_cd string,
    group_name string, agent_id bigint, effect_dt timestamp_ntz, expire_dt timestamp_ntz,
    sold_dt timestamp_ntz, create_dt timestamp_ntz,
    detail struct<
        mst_cert_nbr: string, orig_dt: timestamp_ntz, network_effect_dt: timestamp_ntz,
        deduct: decimal(19,4), pay_freq_cd: string, rx_group_id: string>,
    cert_documents array<struct<doc_ver_id: bigint, type_cd_id: int, filename: string>>
    """,
)

# One row per insured or dependant on a certificate version. There is no primary key.
POLICY_MEMBERS = Table(
    "policy_members",
    """
    party_id bigint, cert_nbr string, seq_nbr int, member_role string, insrd_id bigint,
    mst_insrd_id bigint, ext_id string, effect_dt timestamp_ntz, expire_dt timestamp_ntz,
    id_card_ind smallint,
    person struct<name: string, dob: timestamp_ntz, gender: string, ssn_passport: string>
    """,
)

# One row per raw prod_cd value, with the product's effective-dated properties.
POLICY_PRODUCTS = Table(
    "policy_products",
    """
    prod_cd string, prod_type string, family_code string, customer_number string,
    properties array<struct<
        val_id: bigint, prop_id: int, app_type: string, prop_value: string, prop_desc: string,
        effect_dt: timestamp_ntz, expire_dt: timestamp_ntz>>
    """,
)

# One row per agent_id, with the agent's contact records.
AGENTS = Table(
    "agents",
    """
    agent_id bigint, agent_name string, contact_name string,
    addresses array<struct<
        usage_code: string, line1: string, line2: string, city: string, state_desc: string,
        country_desc: string, postal_code: string>>,
    phones array<struct<
        type_code: string, usage_code: string, is_active: boolean, is_primary: boolean,
        phone_number: string, extension: string>>,
    econtacts array<struct<
        type_code: string, usage_code: string, is_active: boolean, is_primary: boolean,
        econtact: string>>
    """,
)

# One row per delivered request for ID cards. Rows with the same request_id are duplicates.
CARD_REQUESTS = Table(
    "card_requests",
    "request_id bigint, cert_nbr string, party_id_list string, requested_at timestamp_ntz",
)

# One row per claim_id. form_id is the tag of a case in the case store.
CLAIMS = Table(
    "claim_authorizations",
    """
    claim_id bigint, form_id string, claim_source_id int, reg_num string,
    received_at timestamp_ntz
    """,
)

# Cases, entities, attributes and relations, distinguished by record_kind. There is no primary key.
CASE_STORE = Table(
    "case_store",
    "source_id bigint, record_kind string, type_id string, pak_value string, entity_id bigint",
)

# One row per delivered schema-change event. Rows with the same event_id are duplicates.
DDL_EVENTS = Table(
    "ddl_events",
    "event_id bigint, posted_at timestamp_ntz, db_user string, event_xml string",
)
