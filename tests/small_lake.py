"""Synthetic input files for a data lake small enough to verify by hand."""

from datetime import date, timedelta

_DAYS = [date(2020, 1, 1) + timedelta(n) for n in range(1827)]
_POPULATION = [
    ("PC_Y0_14,XB", ": "),
    ("PC_Y15_24,XB", "6.0 "),
    ("PC_Y15_24,XB", "4.25 "),
    ("PC_Y25_49,XB", "100.0 "),
    ("PC_Y50_64,XB", "7.5 P"),
    ("PC_OTHER,XB", "1.0 "),
    ("PC_Y0_14,XA", "15.6 "),
    ("PC_Y15_24,XA", "10.9 p"),
    ("PC_Y25_49,XA", "33.3 ep"),
    ("PC_Y50_64,XA", "20.2 "),
    ("PC_Y65_79,XA", "12.345"),
    ("PC_Y80_MAX,XA", "5.5 "),
    ("PC_Y0_14,XALL", "15.2 "),
    ("PC_Y0_14,XZ", "15.2 "),
    ("PC_Y0_14", "15.2 "),
]

FILES = {
    "lookup/dim_country/countries.csv": (
        "country,country_code_2_digit,country_code_3_digit,continent,population\n"
        '"Beta, Republic of",XB,XAB,South,500000\n'
        "Alpha,XA,XAA,North,1000000\n"
        "Gamma,XC,XAC,South,2000000\n"
    ),
    "lookup/dim_date/calendar.csv": (
        "date_key,date,year,month,day,day_name,day_of_year,week_of_month,week_of_year\n"
        + "".join(f"{day:%Y%m%d,%Y-%m-%d,%Y,%m,%d,%A,%j,1,%V}\n" for day in _DAYS)
    ),
    "raw/population/population_by_age.tsv": (
        "indic_de,geo\\time\t2018 \t2019 \n"
        + "".join(f"{key}\t1.0 \t{value}\n" for key, value in _POPULATION)
    ),
    "raw/testing/testing.csv": (
        "country,code,week,cases,tests,population,testing_rate,positivity_rate,source\n"
        "Alpha,XA,2020-W09,10,200,1000000,20.0,5.0,lab\n"
        "Alpha,XA,2020-W09,10,200,1000000,20.0,5.0,lab\n"
        "Alpha,XA,2020-W09,11,200,1000000,20.0,5.5,lab\n"
        "Beta,XB,2020-W53,5,n/a,500000,,,lab\n"
        "Beta,XB,2024-W01,0,0,500000,0.0,,clinic\n"
        "Beta,XB,2020-W9,1,10,500000,2.0,10.0,lab\n"
        "Omega,XZ,2020-W09,1,10,100000,10.0,10.0,lab\n"
    ),
    "raw/cases_deaths/first.csv": (
        "country,country_code,continent,population,indicator,daily_count,date,rate_14_day,source\n"
        "Alpha,XAA,North,1000000,cases,40,2020-03-01,4.0,agency\n"
        "Alpha,XAA,North,1000000,deaths,2,2020-03-01,0.2,agency\n"
        "Alpha,XAA,North,1000000,cases,-3,2020-03-02,,agency\n"
        "Omega,XAZ,North,100000,cases,1,2020-03-01,,agency\n"
    ),
    "raw/cases_deaths/late/second.csv": (
        "source,date,daily_count,indicator,population,country_code,country\n"
        "agency,2020-03-01,5,cases,1000000,XAA,Alpha\n"
    ),
    "raw/hospital_admissions/hospital.csv": (
        "country,indicator,date,year_week,value,source,url\n"
        "Alpha,hospital,2020-03-01,2020-W09,120.0,agency,\n"
        "Alpha,icu,2020-03-01,2020-W09,15,agency,\n"
        "Alpha,other,,2020-W09,3.4,agency,\n"
        f'"Beta, Republic of",icu,2020-03-01,2020-W09,4,{"x" * 501},\n'
    ),
}
