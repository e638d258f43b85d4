import re

from tests.brute_force.values import (
    SPACE,
    slice_or_none,
    day,
    get_nested,
    money,
    parse_json,
)
from tests.helpers import read_table_rows


def split_tokens(text):
    for mark in "()[]{}<>%":
        text = text.replace(mark, f" {mark} ")
    return [token for token in re.split(f"[{SPACE}]", text) if token]


def find_amount_candidates(tokens):
    padded = ["", "", *tokens, "", ""]
    for pos in range(2, len(tokens)):
        y, z, a, b, c, d, e = padded[pos - 2 : pos + 5]
        unit = c.find("元")
        if unit < 0:
            continue
        through_unit = {
            mark: c[c.find("币" if "币" in c else mark) + 1 : unit + 1]
            for mark in "过：币"
        }
        leads = a.endswith(("币", "资金", "不超过" if unit == 2 else "超过")) or (
            a == "过" and z.endswith("不超")
        )
        if unit <= 2 and (leads or y.endswith("投资额度") or z.endswith("投资额度")):
            yield pos, 1, b + c[:2]
        elif "过" in c:
            yield pos, 2, through_unit["过"]
        elif unit == 0 and "超" in z and "额" in c + d + e:
            yield pos, 3, a.split("币", 1)[-1] + b + "元"
        elif unit == 1 and set("额：") <= set(b):
            yield pos, 4, b.split("：", 1)[1] + c[:2]
        elif set("额：") <= set(c):
            yield pos, 5, through_unit["："]
        elif set("额超币") <= set(c):
            yield pos, 6, through_unit["币"]


def find_largest_amount(tokens):
    best = None, None
    for _, _, text in find_amount_candidates(tokens):
        written = re.match(r"([0-9][0-9,]*(?:\.[0-9]+)?)([元万亿])", text)
        yuan = (
            money(written[1], {"元": 1, "万": 10**4, "亿": 10**8}[written[2]])
            if written
            else None
        )
        if yuan is not None and (best[1] is None or yuan > best[1]):
            best = text, yuan
    return best


def extract_place(tokens):
    """The place, and whether the heading is spaced out."""
    for i in reversed(range(min(10, len(tokens)))):
        if tokens[i] == "证":
            return None, True
        if tokens[i].endswith(("股份有限公司", "子公司")):
            if i and tokens[i - 1] == ")":
                return tokens[i - 2] if i > 1 else None, False
            return tokens[i].split("（", 1)[-1][:2], False
    return None, False


def extract_returns(tokens):
    return [
        before + token
        for before, token in zip(["", *tokens], tokens, strict=False)
        if token == "%"
    ]


def extract_categories(tokens):
    found = []
    for i, token in enumerate(tokens):
        if "产品类型" in token:
            found.append(token.split("型", 1)[1][1:])
        elif "类" in token and not found:
            found.append(token)
        elif "品种" in token:
            found += tokens[i + 1 : i + 2]
    return found


def read_documents(folder):
    """Every file with its text, tokens and facts."""
    entries = sorted(
        read_table_rows(folder, "place_names"), key=lambda entry: entry["entry_no"]
    )
    cities = {
        e["short_name"].strip(SPACE): e["full_name"].strip(SPACE)
        for e in entries
        if None not in e.values()
    }
    for file in sorted(
        read_table_rows(folder, "announcement_files"), key=lambda file: file["doc_id"]
    ):
        try:
            text = (file["content"] or b"").decode()
        except UnicodeDecodeError:
            text = ""
        tokens = split_tokens(text)
        file["status"] = (
            "NR" if len(tokens) < 2 else "NC" if tokens[1].startswith("cid") else "ok"
        )
        if file["status"] == "ok":
            file["text"], file["tokens"] = (
                text.replace("\n\n", " ").replace("\n", " "),
                tokens,
            )
            file["n_chars"] = len(file["text"])
            file["place"], file["spaced_out"] = extract_place(tokens)
            file["city"] = cities.get(file["place"], file["place"])
            file["amount_text"], file["amount_yuan"] = find_largest_amount(tokens)
            file["returns"], file["categories"] = extract_returns(
                tokens
            ), extract_categories(tokens)
        yield file


def read_list_entries(folder):
    for page in sorted(
        read_table_rows(folder, "announcement_pages"), key=lambda page: page["page_id"]
    ):
        inside = (page["body"] or "").partition("(")[2].rpartition(")")[0]
        for pos, entry in enumerate(
            get_nested(parse_json(inside), 0, "listInfo", "content") or []
        ):
            published = day(slice_or_none(get_nested(entry, "publishDate"), 0, 10))
            yield {
                **(entry or {}),
                "page_id": page["page_id"],
                "pos": pos,
                "publish_date": published,
            }


def read_listed_facts(folder):
    files = {file["file_path"]: file for file in read_documents(folder)}
    for path, entry in {
        entry.get("destFilePath"): entry for entry in read_list_entries(folder)
    }.items():
        if path is not None:
            yield {
                "file_path": path,
                "status": "NR",
                **files.get(path, {}),
                **entry,
                "firm": entry.get("companyName"),
            }
