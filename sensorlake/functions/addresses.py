"""IP address helpers built from Spark's own string and array functions.

Spark has no IP type. Every address, IPv4 or IPv6, is turned into a
128-character string of bits (IPv4 as the IPv4-mapped IPv6 address
``::ffff:a.b.c.d``), so a CIDR test is a prefix comparison and stays inside
generated code. Unparsable text gives null bits and is never inside a network.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


_V4 = r"^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}$"
_MAPPED = "0" * 80 + "1" * 16

def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ipv4_to_long(c: Column | str) -> Column:
    """Numeric value of a dotted IPv4 address, null when it is not one."""
    s = F.trim(_col(c))
    octets = [F.substring_index(s, ".", 1),
              F.substring_index(F.substring_index(s, ".", 2), ".", -1),
              F.substring_index(F.substring_index(s, ".", 3), ".", -1),
              F.substring_index(s, ".", -1)]
    o = [x.cast("bigint") for x in octets]
    ok = s.rlike(_V4)
    for x in o:
        ok = ok & (x <= 255)
    return F.when(ok, o[0] * 16777216 + o[1] * 65536 + o[2] * 256 + o[3])


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and apply ``body`` to it (a one-element transform)."""
    return F.transform(F.array(value), body)[0]


def _v6_groups(halves: Column) -> Column:
    """Eight hex groups from an address split at '::', or null when malformed."""
    lt, rt = F.get(halves, 0), F.get(halves, 1)
    empty = F.array().cast("array<string>")
    left = F.when(lt == "", empty).otherwise(F.split(lt, ":", -1))
    right = F.when(rt.isNull() | (rt == ""), empty).otherwise(F.split(rt, ":", -1))
    fill = 8 - F.size(left) - F.size(right)
    return (F.when(F.size(halves) == 1, left)
            .when((F.size(halves) == 2) & (fill >= 1),
                  F.concat(left, F.array_repeat(F.lit("0"), fill), right)))


def _v6_bits(groups: Column) -> Column:
    ok = (F.size(groups) == 8) & F.forall(groups, lambda g: g.rlike("^[0-9a-f]{1,4}$"))
    return F.when(ok, F.array_join(
        F.transform(groups, lambda g: F.lpad(F.conv(g, 16, 2), 16, "0")), ""))


def ipv6_bits(c: Column | str) -> Column:
    """128 bits of an IPv6 address (zone id dropped), or null.

    The last two groups may be written as a dotted IPv4 address.
    """
    s = F.regexp_replace(F.lower(F.trim(_col(c))), "%.*$", "")
    tail = F.substring_index(s, ":", -1)
    v4 = ipv4_to_long(tail)
    group = lambda n: F.lower(F.hex(n))
    hexed = F.concat(F.substring(s, F.lit(1), F.length(s) - F.length(tail)),
                     group(F.floor(v4 / 65536).cast("bigint")), F.lit(":"), group(v4 % 65536))
    s = F.when(tail.contains("."), hexed).otherwise(s)
    return _let(_let(F.split(s, "::", -1), _v6_groups), _v6_bits)


def address_bits(c: Column | str) -> Column:
    """128 bits of an IPv4 or IPv6 address as a '0'/'1' string, or null.

    IPv4 becomes the IPv4-mapped IPv6 address ``::ffff:a.b.c.d``.
    """
    v4 = ipv4_to_long(c)
    v4_bits = F.concat(F.lit(_MAPPED), F.lpad(F.bin(v4), 32, "0"))
    return F.when(v4.isNotNull(), v4_bits).when(_col(c).contains(":"), ipv6_bits(c))


@dataclass(frozen=True)
class Network:
    """One CIDR block and its bit prefix."""

    text: str
    prefix: str


def parse_cidr_text(text: str) -> Network | None:
    """Parse one CIDR (or a bare address) with the same rules as ``address_bits``.

    Used on the few configuration rows only; returns None for invalid text.
    """
    import ipaddress

    t = (text or "").strip()
    try:
        net = ipaddress.ip_network(t, strict=False)
    except ValueError:
        return None
    if net.version == 4:
        bits = _MAPPED + format(int(net.network_address), "032b")
        plen = 96 + net.prefixlen
    else:
        bits = format(int(net.network_address), "0128b")
        plen = net.prefixlen
    return Network(t, bits[:plen])


def local_networks(site_lists: DataFrame, list_name: str = "local_net") -> list[Network]:
    """The site's local networks: ``site_lists`` rows of one list, trimmed.

    Site lists are a small configuration table; only the distinct trimmed items
    are fetched. Repeated entries collapse.
    """
    rows = (site_lists.filter(F.col("list_name") == list_name)
            .select(F.trim("item").alias("item")).distinct().collect())
    nets = {n.prefix: n for n in (parse_cidr_text(r["item"]) for r in rows) if n}
    return sorted(nets.values(), key=lambda n: n.prefix)


def is_local(c: Column | str, nets: list[Network]) -> Column:
    """True when the address lies in any of ``nets``; false for invalid text.

    Networks of one length are a set, in which the address's leading bits are
    looked up, so the test costs as much for thousands of networks as for a few.
    Dotted IPv4 addresses are looked up as numbers, all others as 128 bits.
    """
    v6_sets, v4_sets = defaultdict(set), defaultdict(set)
    for n in nets:
        v6_sets[len(n.prefix)].add(n.prefix)
        if n.prefix.startswith(_MAPPED):
            v4_sets[len(n.prefix) - 96].add(int(n.prefix[96:] or "0", 2))
        elif _MAPPED.startswith(n.prefix):  # holds all IPv4 addresses
            v4_sets[0].add(0)

    def in_any(sets: dict[int, set], leading) -> Column:
        test = F.lit(False)
        for length, members in sorted(sets.items()):
            test = test | leading(length).isin(sorted(members))
        return test

    v4 = ipv4_to_long(c)
    v4_test = in_any(v4_sets, lambda length: F.shiftright(v4, 32 - length))
    v6_test = _let(ipv6_bits(c), lambda bits: in_any(v6_sets, lambda length: F.substring(bits, 1, length)))
    return F.coalesce(F.when(_col(c).contains(":"), v6_test).otherwise(v4_test), F.lit(False))


# Reference SQL (DuckDB dialect): the same 128-bit string of an address held
# in the placeholder {S}, and the CTE ``local_nets(prefix)`` of the site's
# local networks as bit prefixes. Used by the reference SQL of the queries.
ADDRESS_BITS_SQL = r"""
CASE WHEN regexp_full_match({S}, '[0-9]{{1,3}}\.[0-9]{{1,3}}\.[0-9]{{1,3}}\.[0-9]{{1,3}}')
      AND list_bool_and(list_transform(string_split({S}, '.'), lambda o: o::INT <= 255)) THEN
  repeat('0', 80) || repeat('1', 16)
  || array_to_string(list_transform(string_split({S}, '.'), lambda o: lpad(bin(o::INT), 8, '0')), '')
WHEN {S} LIKE '%:%' AND len(string_split({S}, '::')) <= 2 THEN
  (SELECT CASE WHEN len(g) = 8 AND list_bool_and(list_transform(g, lambda x: regexp_full_match(x, '[0-9a-f]{{1,4}}')))
     THEN array_to_string(list_transform(g, lambda x: lpad(bin(('0x' || x)::INT), 16, '0')), '') END
   FROM (SELECT CASE WHEN len(p) = 1 THEN l
                     WHEN 8 - len(l) - len(r) >= 1 THEN l || list_transform(range(8 - len(l) - len(r)), lambda x: '0') || r END AS g
         FROM (SELECT p, CASE WHEN p[1] = '' THEN []::VARCHAR[] ELSE string_split(p[1], ':') END AS l,
                      CASE WHEN len(p) = 2 AND p[2] <> '' THEN string_split(p[2], ':') ELSE []::VARCHAR[] END AS r
               FROM (SELECT string_split({S}, '::') AS p))))
END"""


def address_bits_sql(expr: str) -> str:
    """``ADDRESS_BITS_SQL`` applied to a SQL expression."""
    return ADDRESS_BITS_SQL.replace("{S}", f"lower(trim({expr}))").replace("{{", "{").replace("}}", "}")


LOCAL_NETS_SQL = f"""
local_nets AS (
  SELECT DISTINCT left(bits, CASE WHEN strpos(item, ':') > 0 THEN coalesce(plen, 128)
                                  ELSE 96 + coalesce(plen, 32) END) AS prefix
  FROM (SELECT item, TRY_CAST(split_part(item, '/', 2) AS INTEGER) AS plen,
               {address_bits_sql("split_part(item, '/', 1)")} AS bits
        FROM (SELECT trim(item) AS item FROM site_lists WHERE list_name = 'local_net'))
  WHERE bits IS NOT NULL)"""


def local_addresses_sql(name: str, addr_query: str) -> str:
    """CTE ``name(addr)``: the local addresses among those ``addr_query`` yields."""
    return f"""
{name} AS (
  SELECT addr FROM (SELECT addr, {address_bits_sql("addr")} AS bits
                    FROM (SELECT DISTINCT addr FROM ({addr_query}) WHERE addr IS NOT NULL))
  WHERE EXISTS (SELECT 1 FROM local_nets n WHERE starts_with(bits, n.prefix)))"""
