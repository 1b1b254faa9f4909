import pytest

from martwright.functions.xml import xml_children
from tests.support import evaluate

# All documents here are synthetic test data, including the malformed and malicious ones.
EXTERNAL_ENTITY_XML = (
    '<!DOCTYPE R [<!ENTITY e SYSTEM "file:///made/up">]><R><A>&e;</A></R>'
)


@pytest.mark.parametrize(
    ("document", "root", "child"),
    [
        ("<R><A>x</A><A>y</A></R>", "R", "x"),
        ("<R><A/></R>", "R", ""),
        ("<R><B><A>deep</A></B><a>lower</a></R>", "R", None),
        ("<R><A> a<B>&lt;b</B><![CDATA[&c]]><!-- no --> </A>tail</R>", "R", " a<b&c "),
        ('<R xmlns="urn:x"><A>x</A></R>', "{urn:x}R", None),
        ('<R xmlns:n="urn:x"><n:A>other</n:A><A>x</A></R>', "R", "x"),
        ("<R><A>cut off", None, None),
        ("<R/><R/>", None, None),
        (EXTERNAL_ENTITY_XML, None, None),
        ("", None, None),
        (None, None, None),
    ],
)
def test_extracts_full_text_of_first_direct_child(spark, document, root, child):
    actual = evaluate(spark, "v string", [document], xml_children("v", ["A"]))
    assert actual == [{"root": root, "A": child}]
