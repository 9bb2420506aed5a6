"""Business constants of the daily collections report and the run parameters.

Labels are matched exactly (case, spaces and accents matter), so they are kept
here verbatim, in the spelling the source data uses.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field
from decimal import Decimal

# Client types that may be worked by the collections team.
CLIENT_TYPES = ("Mixto (Asociado/Cliente)", "Solo Asociado")

# Member statuses kept in the eligible portfolio.
MEMBER_STATUSES = ("Activo Normal", "Activo Cobranza Interna", "Inactivo", "Receso")

# The 19 contact-centre campaigns that make up the published worklist.
WORKLIST_CAMPAIGNS = (
    "CSS MORA 2", "CSS MORA 3", "CSS MORA 4", "CSS MORA 5", "CSS MORA 6", "CSS MORA 7",
    "CSSMORA1CORTE5", "CSSMORA1CORTE10", "CSSMORA1CORTE15", "CSSMORA1CORTE20",
    "CSSMORA1CORTE25", "CSSMORA1CORTE30",
    "REG BOGOTA", "REG CALI", "REG CARIBE", "REG EJECAFETERO", "REG MEDELLIN", "REG PALMIRA",
    "CSSCUOTA0HASTA6",
)

# Campaigns that are eligible for the report but are not contact-centre work.
OTHER_ELIGIBLE_CAMPAIGNS = (
    "CARTERA CASTIGO", "CSSALTAPRIORID", "CSSBAJAPRIORID", "MORA >= 4 CR", "MORA 1 CR",
    "MORA 2 - 3 CR",
)

# Campaign, portfolio type and routing labels of the newly-overdue cohort.
ZERO_ARREARS_CAMPAIGN = "MORA 0 CR"
ARREARS_PORTFOLIO = "M"
FIRST_BUCKET_CAMPAIGN = "CSSMORA1CORTE5"
LATER_BUCKET_CAMPAIGN = "CSS MORA 2"
CONTACT_CENTRE_ACTOR = "CSS"

# Ageing-status labels.
NORMALISED, IMPROVED, UNCHANGED, WORSENED, DUE_SOON = (
    "NORMALIZA", "MEJORA", "MANTIENE", "DETERIORA", "POR VENCER")

# Amount bands of the overdue amount for the period.
AMOUNT_LOW, AMOUNT_MEDIUM, AMOUNT_HIGH = "Monto Bajo", "Monto Medio", "Monto Alto"
LOW_AMOUNT_LIMIT = Decimal("149767.50")
HIGH_AMOUNT_LIMIT = Decimal("416235.00")

# Risk labels of the monthly segment matrix; only the first has a capital second word.
RISK_HIGH, RISK_MEDIUM, RISK_LOW = "Riesgo Alto", "Riesgo medio", "Riesgo bajo"
DEFAULT_RISK = RISK_LOW

# Work priority by (risk, amount band); any other pair has no priority.
PRIORITY_MATRIX = {
    (RISK_HIGH, AMOUNT_HIGH): "Prioridad 1",
    (RISK_HIGH, AMOUNT_MEDIUM): "Prioridad 1",
    (RISK_HIGH, AMOUNT_LOW): "Prioridad 2",
    (RISK_MEDIUM, AMOUNT_HIGH): "Prioridad 1",
    (RISK_MEDIUM, AMOUNT_MEDIUM): "Prioridad 2",
    (RISK_MEDIUM, AMOUNT_LOW): "Prioridad 3",
    (RISK_LOW, AMOUNT_HIGH): "Prioridad 2",
    (RISK_LOW, AMOUNT_MEDIUM): "Prioridad 3",
    (RISK_LOW, AMOUNT_LOW): "Prioridad 3",
}

# Promise status labels.
NO_PROMISE, PROMISE_BROKEN, PROMISE_TODAY, PROMISE_PENDING = (
    "Sin promesa", "Promesa rota", "Promesa Hoy", "Promesa pendiente")

# Contact flags of the worklist.
NOT_WORKED = "SIN_GESTION"
WORKED_RECENTLY = "GESTIONADO"
YES, NO = "SI", "NO"

# Tenure bands by whole months: (lowest month, highest month, label); anything else
# (0, negative, unknown or above 60) falls in the last band.
TENURE_BANDS = (
    (1, 6, "0 - 6 meses"),
    (7, 12, "6 meses - 1 año"),
    (13, 36, "1 año - 3 años"),
    (37, 60, "3 años - 5 años"),
)
TENURE_OTHER = "Mas de 5 Años"

# Relief programmes of the roster table and the sheet read for each; None reads every sheet.
PROGRAMME_A = "restructuring"
PROGRAMME_B = "fee_reversal"
RELIEF_PROGRAMME = "financial_relief"
PROGRAMME_SHEETS = {PROGRAMME_A: None, PROGRAMME_B: None, RELIEF_PROGRAMME: "DATOS SIMULADOR"}

# The 26 account columns of the report, in order, then the two columns only the
# cohort logic uses.
REPORT_ACCOUNT_COLUMNS = (
    "member_id", "member_name", "region", "zone", "client_type", "cutoff_text",
    "member_status", "age_start", "age_today", "overdue_collected", "overdue_period",
    "campaign", "auto_debit", "reported_tenure", "member_age", "phone_home",
    "phone_mailing", "phone_family", "phone_mobile", "phone_office", "email", "assignee",
    "segment", "assistant", "overdue_today", "oldest_item",
)
ACCOUNT_COLUMNS = REPORT_ACCOUNT_COLUMNS + ("portfolio_type", "actor")
EXTRACT_COLUMNS = ("extract_name", "extracted_at", "snapshot_date")

# The nine text columns of a contact record; loaded_at is feed metadata.
CONTACT_COLUMNS = (
    "debtor_id", "contact_date", "promise_date", "response", "action",
    "nonpayment_reason", "channel", "agent", "note",
)

# Workbook file names are matched on this suffix, in any letter case; names
# starting with the office lock-file prefix are never candidates.
WORKBOOK_SUFFIX = ".xlsx"
LOCK_FILE_PREFIX = "~$"


@dataclass(frozen=True)
class ReportConfig:
    """Parameters of one run of the daily report."""

    as_of: _dt.date = _dt.date(2025, 7, 15)
    segment_month: str | None = None
    assignees: tuple[str, str] = ("agent_a", "agent_b")
    organisation_campaign: str | None = None
    low_amount: Decimal = LOW_AMOUNT_LIMIT
    high_amount: Decimal = HIGH_AMOUNT_LIMIT
    max_age: int = 7
    age_cap: int = 4
    recent_days: int = 4
    small_balance_limit: Decimal = Decimal("3000")
    skip_null_dates: bool = False
    require_unique_responses: bool = False
    share_null_history: bool = True     # accounts without a member id share the contacts without one
    flag_relief: bool = False           # look members up in the financial relief roster
    strict_tenure: bool = False         # no tenure band for unknown or future admissions
    client_types: tuple[str, ...] = CLIENT_TYPES
    member_statuses: tuple[str, ...] = MEMBER_STATUSES
    worklist_campaigns: tuple[str, ...] = WORKLIST_CAMPAIGNS
    other_campaigns: tuple[str, ...] = field(default=OTHER_ELIGIBLE_CAMPAIGNS)

    @property
    def month(self) -> str:
        """Month of the segment risk matrix to use, ``YYYY-MM``."""
        return self.segment_month or self.as_of.strftime("%Y-%m")

    @property
    def eligible_campaigns(self) -> tuple[str, ...]:
        extra = (self.organisation_campaign,) if self.organisation_campaign else ()
        return self.worklist_campaigns + self.other_campaigns + extra


DEFAULT_CONFIG = ReportConfig()
