import pytest

from chunkwise.sources.csv_text import header_of, split_records


# All CSV texts below are made up for the test, including the deliberately broken ones.
@pytest.mark.parametrize(
    "text, records",
    [
        ("a,b,c\n1,a,\n", [["a", "b", "c"], ["1", "a", None]]),
        ('a,b,c\n2,"",x\n', [["a", "b", "c"], ["2", None, "x"]]),
        ("a,b,c\n3,b\n", [["a", "b", "c"], ["3", "b"]]),
        ("a,b,c\n4,c,d,e\n", [["a", "b", "c"], ["4", "c", "d", "e"]]),
        ("a,b\n\n\r\n5,6\n\n", [["a", "b"], ["5", "6"]]),
        ('a,b,c\n5,"p,q","say ""hi"", ok"\n', [["a", "b", "c"], ["5", "p,q", 'say "hi", ok']]),
        ("a,b,c\n007, pad ,z", [["a", "b", "c"], ["007", " pad ", "z"]]),
        ("﻿a,b\r\n1,2\r\n", [["a", "b"], ["1", "2"]]),
        ('a,b\n1,"line one\r\nline two"\n', [["a", "b"], ["1", "line one\r\nline two"]]),
        ("a,b\n1,x\ry\n", [["a", "b"], ["1", "x\ry"]]),
        ("a,b\n1,", [["a", "b"], ["1", None]]),
        ("h\n", [["h"]]),
        ("", []),
        ("a,b\nÄ,ünï—code\n", [["a", "b"], ["Ä", "ünï—code"]]),
    ],
)
def test_records(text, records):
    assert split_records(text) == (records, False)


@pytest.mark.parametrize(
    "text",
    ['a,b\n1,ab"c\n', 'a,b\n1,"abc\n2,3\n', 'a,b\n1,"abc"x\n', 'a,b\n"1""\n'],
)
def test_broken_quoting(text):
    records, broken = split_records(text)
    assert broken and records == [["a", "b"]]


def test_header():
    assert header_of('﻿"u,k",b\r\n1,2') == ["u,k", "b"]
    assert header_of("") is None
    assert header_of('"open\n') is None
