"""Pseudonyms for personal numbers, dates and addresses, as DataFrame expressions only.

A value found in a text is first validated: a card number by its check digit, a
date by the calendar, an address by the range of its parts.  What is valid is
then permuted within its own format by a keyed Feistel network, so that the
pseudonym is valid too and has the same layout.  The permutation depends on the
key, the kind and the value alone: equal values stay equal in all documents, and
different values stay different.

The network works on a pair of numbers ``(a, b)`` below limits ``(m, n)`` and adds
a keyed hash of one half to the other, in turn.  Every format is written as such a
pair, so no value ever leaves its range:

========  =============================================  ==========================
kind      found                                          permuted
========  =============================================  ==========================
card      13 to 19 digits with a valid check digit       all digits but the check digit, which is recomputed
phone     North American layout, 10 digits               all ten; area and exchange stay in or out of 200 to 999
ssn       ddd-dd-dddd in the ranges that are issued      area with group, and serial
ip        four numbers up to 255                         both halves
date      yyyy-mm-dd from 1904 to 2099                   the day within these years
email     name@host                                      all letters and digits of the name
========  =============================================  ==========================
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from starmart.llm.tables import read_table

ROUNDS = 8
KEY_SETTING = "spark.starmart.pseudonyms.key"
"""The session setting that holds the secret key."""
# Names and hosts are taken whole, without a way back, so that the search stays linear in any text.
_EMAIL = (r"(?=[._%+-]*+[A-Za-z0-9])[A-Za-z0-9._%+-]++@(?=[A-Za-z0-9.-]*\.[A-Za-z]{2})"
          r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)*+")
_DATE = r"\d{4}-\d{2}-\d{2}"
_SSN = r"\d{3}-\d{2}-\d{4}"
_IP = r"\d{1,3}(?:\.\d{1,3}){3}"
_PHONE = r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
_OTHER = rf"(?:{_DATE}|{_SSN}|{_IP}|{_PHONE})(?![\w@-]|\.\d)"
_DIGITS = r"\d++(?![\w@]|\.\d)"
# A run of any length: what stands next to a card is told apart from it by ``cards_within``.
_RUN = rf"(?=\d(?:[ -]?\d){{12}}){_DIGITS}(?:(?: (?!{_EMAIL}|{_OTHER})|-){_DIGITS})*+"
FOUND = rf"(?:(?<![\w.%+-]){_EMAIL}|(?<![\w.@+-])(?:{_OTHER}|{_RUN}))"
FIRST_DAY, DAYS = "1904-01-01", (147, 487)
"""The 71,589 days of 1904 to 2099, as a product of two numbers."""


def feistel(left: Column, right: Column, limits: tuple[Column, Column], key: str, kind: str | Column) -> Column:
    """The pair ``(left, right)`` permuted among all pairs below ``limits``; fields ``a`` and ``b``."""
    def keyed(i: Column, half: Column, limit: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), i, half, *limits), 256)
        return F.pmod(F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint"), limit)

    def turn(pair: Column, i: Column) -> Column:
        even = i % 2 == 0
        a = F.when(even, (pair["a"] + keyed(i, pair["b"], limits[0])) % limits[0]).otherwise(pair["a"])
        b = F.when(even, pair["b"]).otherwise((pair["b"] + keyed(i, pair["a"], limits[1])) % limits[1])
        return F.struct(a.cast("bigint").alias("a"), b.cast("bigint").alias("b"))

    start = F.struct(left.cast("bigint").alias("a"), right.cast("bigint").alias("b"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn)


def _pad(number: Column, width: Column | int) -> Column:
    return F.lpad(number.cast("string"), width, "0")


def _fill(layout: Column, signs: str, values: Column) -> Column:
    """``layout`` with its characters of class ``signs`` replaced, in order, by those of ``values``."""
    return F.array_join(F.zip_with(F.split(layout, signs, -1), F.split(values, ""),
                                   lambda gap, sign: F.concat(gap, F.coalesce(sign, F.lit("")))), "")


def _ten_to(n: Column) -> Column:
    return F.rpad(F.lit("1"), (n + 1).cast("int"), "0").cast("bigint")


def check_digit(digits: Column) -> Column:
    """The digit that completes ``digits`` to a number with a valid Luhn sum."""
    def add(total: Column, item: Column) -> Column:
        doubled = item["d"].cast("int") * F.when(item["i"] % 2 == 0, 2).otherwise(1)
        return total + doubled - F.when(doubled > 9, 9).otherwise(0)

    places = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.struct(d.alias("d"), i.alias("i")))
    total = F.aggregate(F.filter(places, lambda p: p["d"] != ""), F.lit(0), add)
    return ((10 - total % 10) % 10).cast("string")


def _whole(pattern: str) -> str:
    return rf"^(?:{pattern})$"


def _split_digits(digits: Column, key: str, kind: str) -> Column:
    """A string of digits permuted among those of its length."""
    n = F.length(digits)
    head = F.floor(n / 2)
    pair = feistel(F.substr(digits, F.lit(1), head), F.substr(digits, head + 1), (_ten_to(head), _ten_to(n - head)),
                   key, kind)
    return F.transform(F.array(pair), lambda p: F.concat(_pad(p["a"], head), _pad(p["b"], n - head)))[0]


def kind_of(value: Column) -> Column:
    """The kind of a value that ``FOUND`` matched, or null when it isn't valid."""
    digits = F.regexp_replace(value, r"\D", "")
    day = F.try_to_date(value, "yyyy-MM-dd")
    return (F.when(value.contains("@"), "email")
            .when(value.rlike(_whole(_DATE)), F.when(day.between("1904-01-01", "2099-12-31"), "date"))
            .when(value.rlike(_whole(_SSN)),
                  F.when(value.rlike(r"^(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}$"), "ssn"))
            .when(value.rlike(_whole(_IP)),
                  F.when(F.forall(F.split(value, r"\."), lambda p: p.cast("int") < 256), "ip"))
            .when(value.rlike(_whole(_PHONE)), "phone")
            .when(_is_card(digits), "card"))


def _is_card(digits: Column) -> Column:
    return F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)


def _let(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def cards_within(run: Column) -> Column:
    """``run`` cut into pieces ``(value, kind)``, where cards begin and end at its separators.

    Long runs are searched in sections of 64 numbers, each together with the next one.  Where
    possible cards of a section overlap, the one with more digits counts, then the first; a
    card that reaches into the next section goes before those that begin there.
    """
    def search(sections: Column) -> Column:
        def in_section(own: Column, i: Column) -> Column:
            text = F.concat(own, F.coalesce(F.get(sections, i + 1), F.lit("")))
            return F.struct(text.alias("text"), F.length(own).alias("own"), _cards_from(text, F.length(own)).alias("cards"))

        return F.transform(sections, in_section)

    def piece(value: Column, kind: Column) -> Column:
        return F.struct(value.alias("value"), kind.cast("string").alias("kind"))

    def end(section: Column) -> Column:
        """The place behind the section's own text, or behind its last card when that is longer."""
        last = F.array_max(F.transform(section["cards"], lambda c: c["at"] + c["size"]))
        return F.greatest(section["own"] + 1, F.coalesce(last, F.lit(1)))

    def cut(sections: Column) -> Column:
        def cut_section(section: Column, i: Column) -> Column:
            before = F.get(sections, i - 1)
            first = F.when(i > 0, end(before) - before["own"]).otherwise(1)
            free = F.filter(section["cards"], lambda c: c["at"] >= first)

            def cut_at(cards: Column) -> Column:
                def behind(k: Column) -> Column:
                    return F.when(k > 0, F.get(cards, k - 1)["at"] + F.get(cards, k - 1)["size"]).otherwise(first)

                pieces = F.transform(cards, lambda c, k: F.array(
                    piece(F.substr(section["text"], behind(k), c["at"] - behind(k)), F.lit(None)),
                    piece(F.substr(section["text"], c["at"], c["size"]), F.lit("card"))))
                rest = behind(F.size(cards))
                return F.concat(F.flatten(pieces), F.array(
                    piece(F.substr(section["text"], rest, end(section) - rest), F.lit(None))))

            return _let(free, cut_at)

        return F.flatten(F.transform(sections, cut_section))

    return _let(_let(F.regexp_extract_all(run, F.lit(r"(?:\d++[ -]?+){1,64}+"), F.lit(0)), search), cut)


def _cards_from(run: Column, own: Column) -> Column:
    """Place and size of the cards in ``run`` that begin within its first ``own`` characters, in order."""
    def search(starts: Column) -> Column:
        def from_(i: Column) -> Column:
            last = F.least(i + 19, F.size(starts) - 1)
            return F.transform(F.sequence(i + 1, last), lambda j: F.struct(
                (starts[i] - starts[j] + j - i).alias("order"), starts[i].alias("at"),
                (starts[j] - 1 - starts[i]).alias("size")))

        firsts = F.filter(F.sequence(F.lit(0), F.size(starts) - 2), lambda i: starts[i] <= own)
        # The order is the number of digits below zero.
        spans = F.filter(F.flatten(F.transform(firsts, from_)), lambda c: c["order"].between(-19, -13))
        valid = F.filter(spans, lambda c: _is_card(F.regexp_replace(F.substr(run, c["at"], c["size"]), r"\D", "")))
        none = F.array().cast("array<struct<order:int,at:int,size:int>>")
        apart = F.aggregate(F.array_sort(valid), none, lambda chosen, c: F.when(
            F.exists(chosen, lambda x: (x["at"] < c["at"] + c["size"]) & (c["at"] < x["at"] + x["size"])), chosen)
            .otherwise(F.concat(chosen, F.array(c))))
        return F.array_sort(F.transform(apart, lambda c: F.struct(c["at"].alias("at"), c["size"].alias("size"))))

    numbers = F.split(F.regexp_replace(run, "[ -]$", ""), "[ -]")
    starts = F.aggregate(numbers, F.array(F.lit(1)), lambda found, digits: F.concat(
        found, F.array(F.element_at(found, -1) + F.length(digits) + 1)))
    return _let(starts, search)


def pseudonym(value: Column, kind: Column, key: str) -> Column:
    """The value that stands for ``value``, of the same kind and layout."""
    digits = F.regexp_replace(value, r"\D", "")

    def of(pair: Column, write) -> Column:
        return F.transform(F.array(pair), write)[0]

    body = _split_digits(F.substr(digits, F.lit(1), F.length(digits) - 1), key, "card")
    card = F.transform(F.array(body), lambda b: _fill(value, r"\d", F.concat(b, check_digit(b))))[0]

    def part(start: int, length: int) -> Column:
        return F.substring(F.right(digits, F.lit(10)), start, length).cast("bigint")

    def dial(prefix: Column, line: Column) -> Column:
        return _fill(value, r"\d", F.concat(F.substr(digits, F.lit(1), F.length(digits) - 10), prefix, _pad(line, 4)))

    area, exchange, line = part(1, 3), part(4, 3), part(7, 4)
    assigned = of(feistel(area - 200, (exchange - 200) * 10_000 + line, (F.lit(800), F.lit(8_000_000)), key, "phone"),
                  lambda p: dial(F.concat(_pad(p["a"] + 200, 3), _pad(F.floor(p["b"] / 10_000) + 200, 3)),
                                 p["b"] % 10_000))
    # All other numbers change places among themselves: 200,000 prefixes by their area, 160,000 by their exchange.
    low = 200_000
    other = of(feistel(F.when(area < 200, area * 1000 + exchange).otherwise(low + (area - 200) * 200 + exchange), line,
                       (F.lit(360_000), F.lit(10_000)), key, "phone"),
               lambda p: dial(F.when(p["a"] < low, _pad(p["a"], 6)).otherwise(F.concat(
                   _pad(F.floor((p["a"] - low) / 200) + 200, 3), _pad((p["a"] - low) % 200, 3))), p["b"]))
    phone = F.when((area >= 200) & (exchange >= 200), assigned).otherwise(other)

    # Areas run from 001 to 899 without 666, groups from 01 to 99, serials from 0001 to 9999.
    area = F.substring(digits, 1, 3).cast("int")
    place = area - F.when(area > 666, 2).otherwise(1)
    ssn = of(feistel(place * 99 + F.substring(digits, 4, 2).cast("int") - 1, F.substring(digits, 6, 4).cast("int") - 1,
                     (F.lit(898 * 99), F.lit(9999)), key, "ssn"),
             lambda p: F.concat_ws("-", _pad(F.floor(p["a"] / 99) + F.when(p["a"] >= 665 * 99, 2).otherwise(1), 3),
                                   _pad(p["a"] % 99 + 1, 2), _pad(p["b"] + 1, 4)))

    byte = F.transform(F.split(value, r"\."), lambda p: p.cast("int"))
    ip = of(feistel(byte[0] * 256 + byte[1], byte[2] * 256 + byte[3], (F.lit(65536), F.lit(65536)), key, "ip"),
            lambda p: F.concat_ws(".", *[x.cast("string") for x in (
                F.floor(p["a"] / 256), p["a"] % 256, F.floor(p["b"] / 256), p["b"] % 256)]))

    day = F.datediff(F.try_to_date(value, "yyyy-MM-dd"), F.lit(FIRST_DAY).cast("date"))
    date = of(feistel(F.floor(day / DAYS[1]), day % DAYS[1], (F.lit(DAYS[0]), F.lit(DAYS[1])), key, "date"),
              lambda p: F.date_format(F.date_add(F.lit(FIRST_DAY).cast("date"), (p["a"] * DAYS[1] + p["b"]).cast("int")),
                                      "yyyy-MM-dd"))

    # Names are permuted as numbers in base 36, so they come out in lower case.  A piece has up to 20 signs,
    # and its key depends on all before it.
    name = F.substring_index(value, "@", 1)
    all_signs = F.lower(F.regexp_replace(name, "[^A-Za-z0-9]", ""))

    def permuted(signs: Column, before: Column) -> Column:
        n = F.length(signs)
        head = F.floor(n / 2)
        limits = tuple(F.rpad(F.lit("1"), (x + 1).cast("int"), "0") for x in (head, n - head))
        return of(feistel(F.conv(F.concat(F.lit("0"), F.substr(signs, F.lit(1), head)), 36, 10),
                          F.conv(F.substr(signs, head + 1), 36, 10),
                          tuple(F.conv(x, 36, 10).cast("bigint") for x in limits), key, F.concat(F.lit("email"), before)),
                  lambda p: F.lower(F.concat(
                      F.when(head > 0, _pad(F.conv(p["a"].cast("string"), 10, 36), head)).otherwise(""),
                      _pad(F.conv(p["b"].cast("string"), 10, 36), n - head))))

    pieces = F.transform(F.sequence(F.lit(0), F.floor((F.length(all_signs) - 1) / 20).cast("int")), lambda i: permuted(
        F.substr(all_signs, i * 20 + 1, F.lit(20)), F.substr(all_signs, F.lit(1), i * 20)))
    email = F.concat(_fill(name, "[A-Za-z0-9]", F.array_join(pieces, "")), F.lit("@"), F.substring_index(value, "@", -1))
    written = {"card": card, "phone": phone, "ssn": ssn, "ip": ip, "date": date, "email": email}
    out = F.when(kind.isNull(), value)
    for name_, expression in written.items():
        out = out.when(kind == name_, expression)
    return out


def pseudonymise(docs: DataFrame, key: str | None = None) -> DataFrame:
    """``doc_id, text, n_replaced, replaced`` per row of ``docs``.

    Whoever knows ``key`` can undo the replacement.  It is taken from the session's setting
    ``spark.starmart.pseudonyms.key`` by default.  Without one, every call draws its own, so
    pseudonyms are then the same within a result only.

    ``text`` has every valid value replaced; all else stays as it was.
    ``replaced`` lists the kind and the pseudonym of each, in the order of the
    text.  A null text stays null and has nothing to replace.
    """
    key = key or docs.sparkSession.conf.get(KEY_SETTING, None) or secrets.token_hex(32)
    found = F.when(F.col("text").rlike(FOUND), F.regexp_extract_all("text", F.lit(FOUND), F.lit(0)))
    rows = docs.select("doc_id", "text", found.alias("found"))
    kinds = F.transform("found", lambda v: F.struct(v.alias("value"), kind_of(v).alias("kind")))
    rows = rows.withColumn("found", kinds)
    rows = rows.withColumn("found", F.transform("found", lambda f: F.when(
        f["kind"].isNull() & f["value"].rlike(r"^\d++(?:[ -]\d++)++$"), cards_within(f["value"])).otherwise(F.array(f))))
    rows = rows.withColumn("found", F.transform("found", lambda pieces: F.transform(pieces, lambda f: F.struct(
        f["kind"].alias("kind"), pseudonym(f["value"], f["kind"], key).alias("pseudonym")))))
    gaps = F.split("text", FOUND, -1)
    text = F.array_join(F.zip_with(gaps, "found", lambda gap, f: F.concat(
        gap, F.coalesce(F.array_join(F.transform(f, lambda p: p["pseudonym"]), ""), F.lit("")))), "")
    valid = F.filter(F.flatten("found"), lambda f: f["kind"].isNotNull())
    return rows.select("doc_id", F.when(F.col("found").isNull(), F.col("text")).otherwise(text).alias("text"),
                       F.coalesce(F.size(valid), F.lit(0)).alias("n_replaced"),
                       F.coalesce(valid, F.array().cast("array<struct<kind:string,pseudonym:string>>")).alias("replaced"))


def run_pseudonyms(spark: SparkSession, root: str) -> DataFrame:
    return pseudonymise(read_table(spark, root, "documents"))
