"""A synthetic five-user fleet, small enough to compute the expected reports by hand."""

from datetime import date

from tests.support import make_log

RUN_DATE = date(2024, 1, 20)

ACCOUNTS = [(10, "Acme"), (20, "Borealis, Inc."), (30, None)]
USERS = [
    (1, "Ada", "Ames", "ada@example.com", 10),
    (2, "Bo", "Berg", "bo@example.com", 20),
    (3, "Cy", "Cole", "cy@example.com", 99),
    (4, "Di", "Dunn", "di@example.com", 30),
    (5, "Ed", "East", "ed@example.com", 10),
]
HISTORY = [
    make_log(1, "2024-01-11 23:59:59", -1, app_km=100),
    make_log(1, "2024-01-12 00:00:00", 0, app_km=100),
    make_log(1, "2024-01-18 12:00:00", None, app_km=-7),
    make_log(1, "2024-01-19 08:00:00", -5, app_km=110),
    make_log(1, "2024-01-19 09:00:00", 0, "OnDuty", 110),
    make_log(1, "2024-01-19 10:00:00", -2, "DiagSyncClear", 110),
    make_log(1, "2024-01-20 23:59:59", 120, app_km=120),
    make_log(1, "2024-01-21 00:00:00", -1, app_km=120),
    make_log(2, "2024-01-15 06:00:00", 0, "DiagMissingClear", 50),
    make_log(2, "2024-01-16 06:00:00", -3, "MalSyncClear", 50),
    make_log(2, "2024-01-19 00:00:00", 50, app_km=50),
    make_log(3, "2024-01-19 23:59:59", -0.5, "OffDuty", 10),
    make_log(4, "2024-01-14 07:00:00", 0, "-", 7),
    make_log(4, "2024-01-20 00:00:00", 7, app_km=7),
    make_log(9, "2024-01-17 07:00:00", 0, app_km=0),
    make_log(None, "2024-01-19 07:00:00", -9, app_km=0),
]
TABLES = {"history": HISTORY, "users": USERS, "accounts": ACCOUNTS}

HEADER = (
    ",Email,Account name,First name,Last name,Logs,Exceptions,Exceptions/Logs,"
    "Exceptions under zero,Except UnZero/Logs,Exceptions type,Exceptions type num,"
    "Exceptions Type/Logs\n"
)
TRAILING_CSV = HEADER + (
    "0,ada@example.com,Acme,Ada,Ames,6,3,50.0%,1,16.7%,Drive,2,33.3%\n"
    "1,ada@example.com,Acme,Ada,Ames,6,3,50.0%,1,16.7%,OnDuty,1,16.7%\n"
    '2,bo@example.com,"Borealis, Inc.",Bo,Berg,3,0,0.0%,0,0.0%,-,-,-\n'
    "3,cy@example.com,-,Cy,Cole,1,1,100.0%,1,100.0%,OffDuty,1,100.0%\n"
    "4,di@example.com,,Di,Dunn,2,1,50.0%,0,0.0%,-,-,-\n"
    "5,,,,,1,1,100.0%,0,0.0%,Drive,1,100.0%\n"
)
DAILY_CSV = HEADER + (
    "0,ada@example.com,Acme,Ada,Ames,3,2,66.7%,1,33.3%,Drive,1,33.3%\n"
    "1,ada@example.com,Acme,Ada,Ames,3,2,66.7%,1,33.3%,OnDuty,1,33.3%\n"
    '2,bo@example.com,"Borealis, Inc.",Bo,Berg,1,0,0.0%,0,0.0%,-,-,-\n'
    "3,cy@example.com,-,Cy,Cole,1,1,100.0%,1,100.0%,OffDuty,1,100.0%\n"
)
PLACEHOLDER_CSV = (
    ",Email,First name,Last name,Logs,Exceptions,Exceptions/Logs,Exceptions type,"
    "Exceptions type num,Exceptions Type/Logs\n"
    "0,-,-,-,0,0,-,-,0,-\n"
)
