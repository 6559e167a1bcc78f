from hiringlake.functions import fields
from tests.samples import evaluate


def assert_cases(spark, column_fn, cases: dict, data_type: str = "string") -> None:
    assert dict(zip(cases, evaluate(spark, column_fn, cases, data_type))) == cases


def test_company(spark):
    cases = {
        None: "Unknown",
        "": "Unknown",
        "Acme (Series A) | Engineer | Remote": "Acme",
        "\xa0Acme\t| Engineer": "Acme",
        "| Engineer": "",
        "Acme is hiring\nStack: Go\n| Rust": "Acme is hiring\nStack: Go",
        "Acme - Engineer": "Acme",
        "Acme - tools — Engineer": "Acme - tools",
        "Acme – Engineer": "[UNKNOWN]Acme –",
        "aT Acme we build Things.\nJoin us ": "acme we build things.\njoin us",
        "We   are hiring now": "[UNKNOWN]We are",
        "Hiring\nnow": "[UNKNOWN]Hiring",
        "\nAcme hires": "Unknown",
    }
    assert_cases(spark, fields.company, cases)


def test_is_named(spark):
    cases = {
        "": False,
        "Unknown": False,
        "[UNKNOWN]We": False,
        "Unknown\nAG": True,
        "U": True,
    }
    assert_cases(spark, fields.is_named, cases)


def test_work_mode(spark):
    cases = {
        None: "Not Mentioned",
        "remote or onsite": "Onsite",
        "hybrid, three days in office": "Onsite",
        "remote or hybrid": "Hybrid",
        "no remote": "Remote",
        "deploy anywhere": "Remote",
        "we work in person": "Not Mentioned",
        "x " * 50_000 + "wfh": "Remote",
    }
    assert_cases(spark, fields.work_mode, cases)


def test_roles(spark):
    cases = {
        None: [],
        "Acme | Senior Engineer - Maps | Product Manager | Oslo": [
            "Senior Engineer",
            "Product Manager",
        ],
        "Staff Engineer | Acme": [],
        "Acme | Data Scientist | Engineering | élead | lead_x": [],
        "Acme | https://a.example/engineer | SWE | SWE": ["SWE", "SWE"],
        "Acme | HTTP://a.example/engineer": ["HTTP://a.example/engineer"],
        "Acme | Remote - senior only": ["Remote"],
        "Acme | - Engineer": [],
        "Acme\nOpen: | Engineer": [],
    }
    assert_cases(spark, fields.roles, cases)


def test_roles_accepts_custom_keywords(spark):
    cases = {"Acme | C++ Guru | Engineer | Cxx": ["C++ Guru"]}
    assert_cases(spark, lambda text: fields.roles(text, ["c++", "c.."]), cases)


def test_seniority(spark):
    cases = {
        None: None,
        (): None,
        ("Principal / Staff Engineer",): "Principal",
        ("Junior Developer", "Staff Engineer"): "Staff",
        ("Senior Tech Lead",): "Lead",
        ("Senior Product Manager",): "Manager",
        ("SRE Engineer",): "Senior",
        ("Jr Developer",): "Junior",
        ("Internal Tools Engineer",): "Intern",
        ("Engineers", "Ruby Developer"): "Mid",
    }
    assert_cases(spark, fields.seniority, cases, "array<string>")


def test_pay_range(spark):
    cases = {
        None: None,
        "$120-160k": ("$", 120_000, 160_000),
        "€95,500 to €70,000.": ("€", 70_000, 95_500),
        "£85K–115k + equity, $10k-20k": ("£", 85_000, 115_000),
        "up to $90k, $40-80/hr": None,
        "$100k-€120k": None,
        "$100k-150kg $100k-150,0000 $10k  -  $20Ké": ("$", 10_000, 20_000),
        "$100k\xa0-\xa0150k": None,
        "$1000k-20k $٩٠k-99k": None,
    }
    assert_cases(spark, fields.pay_range, cases)
